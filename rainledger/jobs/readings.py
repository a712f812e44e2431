"""Tables with one row per reading, for consumers that require deduplicated data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from rainledger.functions.clock import utc_week
from rainledger.jobs.updates import merge_into
from rainledger.operators import versions
from rainledger.schemas import OBSERVATIONS, READING_KEY
from rainledger.session import materialize
from rainledger.sources.lake import Lake

# A reading key is a hot key if its count in a 0.1% sample exceeds the threshold.
_SKEW_SAMPLE_FRACTION = 1e-3
_HOT_KEY_SAMPLE_THRESHOLD = 20


def publish_current_rows(
    lake: Lake,
    observations: DataFrame,
    table: str = "current_observations",
    keyless_table: str = "keyless_observations",
) -> DataFrame:
    """Publish and return each reading's current row. Rows without a reading key go to ``keyless_table``."""
    with lake.change("publish current rows") as change:
        change.store(keyless_table, observations.filter(~versions.has_key()))
        return change.store(table, versions.current_rows(observations))


def seed_readings(lake: Lake, observations: DataFrame, table: str = "readings") -> None:
    """Seed the target table of :func:`upsert_records` with each reading's current row."""
    partitioned_df = _range_partition_readings(
        _with_week_partition(_deduplicate_hot_keys(observations))
    )
    rows = versions.current_rows(partitioned_df, "week").select(
        *OBSERVATIONS.names, "week"
    )
    with lake.change("seed readings") as change:
        change.create(table, rows.schema, partition_by="week")
        change.overwrite(table, rows, rebalance=False)


def upsert_records(
    lake: Lake, raw_records: DataFrame, table: str = "readings"
) -> DataFrame:
    """Upsert landed records into a readings table and return the outcome for each reading.

    A reading's latest record replaces its stored row, so the upsert is idempotent. Only the
    affected week partitions are read and rewritten.
    """
    source = materialize(versions.latest_records(raw_records), "latest-records")
    rows = _with_week_partition(source.select(*OBSERVATIONS.names))
    with lake.change("upsert readings") as change:
        change.create(table, rows.schema, partition_by="week")
        previous_df = merge_into(change, table, rows, _upsert_readings, rebalance=False)
    return versions.classify_upserts(source, previous_df)


def _upsert_readings(stored: DataFrame, rows: DataFrame) -> DataFrame:
    combined_df = stored.withColumn("landed", lit(False)).unionByName(
        rows.withColumn("landed", lit(True))
    )
    rank = F.rank().over(
        Window.partitionBy("week", *READING_KEY).orderBy(desc("landed"))
    )
    return (
        _range_partition_readings(combined_df)
        .withColumn("place", rank)
        .filter(col("place") == 1)
        .select(*stored.columns)
    )


def _range_partition_readings(rows: DataFrame) -> DataFrame:
    """Range-partition so that one shuffle co-locates each reading's rows and yields evenly sized, sorted files."""
    return rows.repartitionByRange("week", *READING_KEY)


def _deduplicate_hot_keys(observations: DataFrame) -> DataFrame:
    """Return the rows that have a reading key, with hot keys deduplicated to their current row.

    A hot key would skew its range partition. Sampling only affects where a key is deduplicated, not the result.
    """
    keyed_df = observations.filter(versions.has_key()).select(*OBSERVATIONS.names)
    key_cols = list(READING_KEY)
    sample_counts = (
        keyed_df.select(key_cols)
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(key_cols)
        .count()
    )
    hot_keys = materialize(
        sample_counts.filter(col("count") > _HOT_KEY_SAMPLE_THRESHOLD).select(key_cols),
        "crowded-readings",
    )
    if hot_keys.isEmpty():
        return keyed_df
    deduplicated_df = versions.current_rows(
        keyed_df.join(broadcast(hot_keys), key_cols, "semi")
    ).select(*OBSERVATIONS.names)
    return keyed_df.join(broadcast(hot_keys), key_cols, "anti").unionByName(
        deduplicated_df
    )


def _with_week_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn("week", utc_week(col("date")))
