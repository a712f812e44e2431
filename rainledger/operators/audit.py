"""Fact table audits: ingestion volumes, arrival delays and data profiling."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    struct,
    timestamp_millis,
    upper,
    when,
)
from pyspark.sql.types import LongType

from rainledger.functions.clock import HOUR_MS, utc_day
from rainledger.functions.readings import (
    format_attributes,
    count_missing,
    missing_share,
)
from rainledger.operators.hot_keys import skew_safe_join, with_group_aggregates
from rainledger.operators.ranks import (
    percentile_rank,
    rank_distinct_values,
    value_at_rank,
)
from rainledger.operators.versions import get_first_arrivals, has_key
from rainledger.schemas import OBSERVATIONS, READING_KEY, INGESTION_TS_COL

# Number of latest rows to show for manual inspection.
SAMPLE_ROWS = 20

# A reading is late if it is first ingested more than this long after it was taken.
LATE_AFTER_MS = 48 * HOUR_MS


def format_for_display(df: DataFrame) -> DataFrame:
    """Format the ``attributes`` array as a string."""
    return df.withColumn("attributes", format_attributes())


def summarize_observations(observations: DataFrame) -> DataFrame:
    """Return one row with the row count and the observation and ingestion time ranges."""
    return observations.agg(
        count("*").alias("row_count"),
        timestamp_millis(F.min("date")).alias("min_observation_ts"),
        timestamp_millis(F.max("date")).alias("max_observation_ts"),
        timestamp_millis(F.min(INGESTION_TS_COL)).alias("first_ingest_ts"),
        timestamp_millis(F.max(INGESTION_TS_COL)).alias("last_ingest_ts"),
    )


def get_latest_rows(observations: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """Return the most recently ingested rows. A run shares one timestamp, so the other columns break ties.

    The cutoff is computed from ingestion timestamps alone, so older partitions and row groups are
    pruned. Rows with a null timestamp sort last and are included only if too few rows have one.
    """
    latest_timestamps = (
        observations.select(INGESTION_TS_COL)
        .dropna()
        .orderBy(desc(INGESTION_TS_COL))
        .take(limit)
    )
    candidates = (
        observations.filter(col(INGESTION_TS_COL) >= latest_timestamps[-1][0])
        if 0 < limit == len(latest_timestamps)
        else observations
    )
    tiebreakers = [
        asc_nulls_last(name) for name in (*READING_KEY, "value", "attributes")
    ]
    return (
        format_for_display(candidates.select(*OBSERVATIONS.names))
        .orderBy(desc_nulls_last(INGESTION_TS_COL), *tiebreakers)
        .limit(limit)
    )


def run_counts(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count rows, missing values and distinct stations per ingestion timestamp, adding any ``extra_aggs``."""
    return observations.groupBy(INGESTION_TS_COL).agg(
        count("*").alias("row_count"),
        count_missing().alias("missing_count"),
        count_distinct("station").alias("station_count"),
        *extra_aggs,
    )


def run_summary(observations: DataFrame) -> DataFrame:
    """Summarize each ingestion run, including counts of new readings and re-ingested rows."""
    run_stats = run_counts(
        observations.dropna(subset=INGESTION_TS_COL),
        F.min("date").alias("min_date_ms"),
        F.max("date").alias("max_date_ms"),
        count_if(~has_key()).alias("keyless_rows"),
    )
    first_arrival_counts = (
        get_first_arrivals(observations)
        .groupBy(INGESTION_TS_COL)
        .agg(count("*").alias("new_readings"))
    )
    new_readings = coalesce("new_readings", lit(0))
    return run_stats.join(first_arrival_counts, INGESTION_TS_COL, "left").withColumns(
        {
            "new_readings": new_readings,
            "repeated_rows": col("row_count") - col("keyless_rows") - new_readings,
        }
    )


def append_report(observations: DataFrame, appended: DataFrame) -> DataFrame:
    """Report post-append table statistics and the number of appended rows per ingestion timestamp."""
    table_stats = observations.groupBy(INGESTION_TS_COL).agg(
        count("*").alias("row_count"),
        count_missing().alias("missing_count"),
        count_if(isnull("date")).alias("null_dates"),
        coalesce(F.sum(array_size("attributes")), lit(0)).alias("attribute_items"),
    )
    appended_rows = coalesce("count", lit(0)).alias("appended_rows")
    return skew_safe_join(
        table_stats,
        appended.groupBy(INGESTION_TS_COL).count(),
        [INGESTION_TS_COL],
        "left",
    ).select(
        INGESTION_TS_COL,
        "row_count",
        appended_rows,
        "missing_count",
        "null_dates",
        "attribute_items",
    )


def day_counts(observations_by_day: DataFrame) -> DataFrame:
    """Return row, missing-value and run counts per ``day``, with the first and last ingestion timestamps."""
    return observations_by_day.groupBy("day").agg(
        count("*").alias("row_count"),
        count_missing().alias("missing_count"),
        count_distinct(INGESTION_TS_COL).alias("run_count"),
        F.min(INGESTION_TS_COL).alias("first_stamp_ms"),
        F.max(INGESTION_TS_COL).alias("last_stamp_ms"),
    )


def arrival_delays(
    observations: DataFrame, late_after_ms: int = LATE_AFTER_MS
) -> DataFrame:
    """Summarize the delay until first ingestion per observation day, with exact percentiles."""
    delays = get_first_arrivals(observations).select(
        utc_day(col("date")).alias("day"),
        (col(INGESTION_TS_COL) - col("date")).alias("delay"),
    )
    late_count = when(col("delay") > late_after_ms, col("weight")).otherwise(0)
    return (
        rank_distinct_values(delays, ["day"], "delay")
        .groupBy("day")
        .agg(
            F.sum("weight").alias("readings"),
            F.sum(late_count).alias("late_readings"),
            value_at_rank("delay", percentile_rank(50)).alias("median_delay_ms"),
            value_at_rank("delay", percentile_rank(95)).alias("p95_delay_ms"),
            F.max("delay").alias("max_delay_ms"),
        )
    )


def profile(table: DataFrame) -> DataFrame:
    """Profile each column: null count, exact distinct count, top value frequency and, for bigints, min and max."""

    def profile_column(name: str) -> DataFrame:
        frequencies = table.groupBy(col(name).alias("item")).agg(
            count("*").alias("rows")
        )
        value, frequency = col("item"), col("rows")
        is_bigint = table.schema[name].dataType == LongType()
        numeric_value = value if is_bigint else lit(None).cast("long")
        return frequencies.agg(
            lit(name).alias("column_name"),
            coalesce(F.sum(frequency), lit(0)).alias("row_count"),
            coalesce(F.sum(when(value.isNull(), frequency)), lit(0)).alias(
                "null_count"
            ),
            count(value).alias("distinct_count"),
            coalesce(F.max(when(value.isNotNull(), frequency)), lit(0)).alias(
                "top_count"
            ),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
        )

    # Each union branch is pruned to one column, so together they scan a columnar table only once.
    return reduce(DataFrame.unionByName, map(profile_column, table.columns))


def flag_counts(observations: DataFrame) -> DataFrame:
    """Count rows, missing values and stations per datatype, attribute position and flag."""
    exploded = observations.select(
        "station", "datatype", "value", posexplode("attributes").alias("index", "flag")
    )
    by_flag = exploded.filter(col("flag") != "").groupBy(
        "datatype", (col("index") + 1).alias("position"), "flag"
    )
    return by_flag.agg(
        count("*").alias("row_count"),
        count_missing().alias("missing_count"),
        missing_share(count_missing(), count("*")).alias("missing_pct"),
        count_distinct("station").alias("station_count"),
    )


def find_station_id_variants(observations: DataFrame) -> DataFrame:
    """Find station IDs that differ only in case or whitespace from the most frequent form, ``usual_id``.

    Counts are grouped by exact ID, so each variant splits one gauge's history across multiple keys.
    """
    normalized_id = upper(regexp_replace("station", r"[\s\p{Z}]+", ""))
    id_counts = (
        observations.dropna(subset="station")
        .groupBy("station")
        .count()
        .withColumn("gauge", normalized_id)
    )
    canonical = F.min(struct((-col("count")).alias("rarity"), "station")).alias("usual")
    variants = with_group_aggregates(id_counts, ["gauge"], canonical).filter(
        col("station") != col("usual.station")
    )
    return variants.select(
        "station",
        col("count").alias("row_count"),
        col("usual.station").alias("usual_id"),
        (-col("usual.rarity")).alias("usual_row_count"),
    )
