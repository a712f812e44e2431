"""Read input tables by name from a folder of plain Parquet tables or from a lake."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.schemas import INPUT_TABLES
from rainledger.session import limit_scan_batch_size, limit_partition_size
from rainledger.sources.lake import Lake


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read tables with their declared columns.

    If ``data_dir`` is a lake root, all tables are read from its latest version. Otherwise each is
    read from the file or folder ``<data_dir>/<name>.parquet``.
    """
    lake = Lake(spark, data_dir)
    if version := lake.latest().number:
        return [
            lake.read(name, version).select(*INPUT_TABLES[name].names) for name in names
        ]
    dfs = (
        spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
        for name in names
    )
    return [limit_scan_batch_size(limit_partition_size(df)) for df in dfs]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table. See :func:`read_tables`."""
    (df,) = read_tables(spark, data_dir, name)
    return df
