"""Track the latest reading and the time of the last valid reading per station and datatype."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from rainledger.functions.readings import MISSING_VALUE, is_missing
from rainledger.operators.versions import has_key
from rainledger.schemas import INGESTION_TS_COL


def to_status_rows(observations: DataFrame) -> DataFrame:
    """Convert each keyed observation to a status row. Rows dated after their ingestion are dropped as invalid."""
    return observations.filter(
        has_key() & (col("date") <= col(INGESTION_TS_COL))
    ).select(
        "station",
        "datatype",
        col("date").alias("last_date_ms"),
        col(INGESTION_TS_COL).alias("last_stamp_ms"),
        col("value").alias("latest_value"),
        is_missing().alias("is_missing"),
        when(col("value") != MISSING_VALUE, col("date")).alias("last_good_ms"),
    )


def latest(statuses: DataFrame) -> DataFrame:
    """Return the latest status per station and datatype, from new or stored rows in any order."""
    reading = struct("last_date_ms", "last_stamp_ms", "latest_value", "is_missing")
    latest_statuses = statuses.groupBy("station", "datatype").agg(
        F.max(reading).alias("reading"), F.max("last_good_ms").alias("last_good_ms")
    )
    return latest_statuses.select("station", "datatype", "reading.*", "last_good_ms")
