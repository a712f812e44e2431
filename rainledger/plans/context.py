"""Default dates and scratch lake setup shared by the predefined queries."""

from datetime import date

from pyspark.sql import SparkSession

from rainledger.functions.clock import Period, midnight_ms
from rainledger.jobs.setup import import_tables, open_lake
from rainledger.session import new_scratch_path
from rainledger.sources.lake import Lake
from rainledger.sources.tables import read_table

# Default observation period and as-of timestamp for reports.
REPORT_PERIOD = Period(date(2010, 1, 1), date(2010, 3, 31))
AS_OF_MS = midnight_ms(date(2010, 4, 24))


def create_scratch_lake(spark: SparkSession, data_dir: str, *table_names: str) -> Lake:
    """Create a lake in the shared scratch directory and copy the named input tables into it."""
    lake = open_lake(spark, new_scratch_path(spark, "warehouse"))
    import_tables(
        lake, **{name: read_table(spark, data_dir, name) for name in table_names}
    )
    return lake
