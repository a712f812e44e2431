"""Approximate aggregates from fixed-size sketches, which merge across tasks and runs without a rescan."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from rainledger.functions.readings import RAIN, is_wet, network
from rainledger.operators.versions import has_key
from rainledger.schemas import READING_KEY, INGESTION_TS_COL

# 2**14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of about 0.8%.
_DISTINCT_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def run_sketches(observations: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each run's row count, HLL sketches of its stations and readings, and any ``extra_aggs``."""
    valid = observations.filter(has_key() & col(INGESTION_TS_COL).isNotNull())
    # Hash first, because a sketch takes a single column and would skip empty strings.
    return valid.groupBy(INGESTION_TS_COL).agg(
        count("*").alias("row_count"),
        hll_sketch_agg(xxhash64("station"), _DISTINCT_BITS).alias("stations"),
        hll_sketch_agg(xxhash64(*READING_KEY), _DISTINCT_BITS).alias("readings"),
        *extra_aggs,
    )


def estimate_distinct_growth(sketches: DataFrame) -> DataFrame:
    """Return cumulative row counts and approximate distinct station and reading counts after each run.

    Reads only the output of :func:`run_sketches`.
    """
    # The unpartitioned window stays small because there is only one row per run.
    cumulative_window = Window.orderBy(INGESTION_TS_COL)
    return sketches.select(
        INGESTION_TS_COL,
        F.sum("row_count").over(cumulative_window).alias("row_count"),
        hll_sketch_estimate(hll_union_agg("stations").over(cumulative_window)).alias(
            "approx_stations"
        ),
        hll_sketch_estimate(hll_union_agg("readings").over(cumulative_window)).alias(
            "approx_readings"
        ),
    )


def estimate_rain_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate each network's median, 90th and 99th percentile of wet rain readings, without deduplicating."""
    wet_readings = observations.filter(
        col("station").isNotNull() & (col("datatype") == RAIN) & is_wet()
    )
    percents = (50, 90, 99)
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return wet_readings.groupBy(network().alias("network")).agg(
        count("*").alias("row_count"),
        F.max("value").alias("max_amount"),
        *[
            quantiles[index].alias(f"p{percent}")
            for index, percent in enumerate(percents)
        ],
    )


def find_heavy_hitter_stations(
    observations: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Find every station with over ``min_share`` of a run's rows, and none with under half that share.

    A frequent-items sketch with ``k`` counters overestimates a count by at most ``3.5 / k`` of the
    rows. It is sized to keep that error under a tenth of ``min_share``, and the filter threshold
    lies between the two bounds.
    """
    top_k = int(2 / min_share) + 1
    max_items_tracked = int(35 / min_share) + 1
    frequent_items = call_function(
        "approx_top_k", "station", lit(top_k), lit(max_items_tracked)
    )
    by_run = observations.dropna(subset=["station", INGESTION_TS_COL]).groupBy(
        INGESTION_TS_COL
    )
    summaries = by_run.agg(
        count("*").alias("run_rows"), frequent_items.alias("frequent")
    )
    candidates = summaries.select(
        INGESTION_TS_COL, "run_rows", inline("frequent").alias("station", "approx_rows")
    )
    heavy_hitters = candidates.filter(
        col("approx_rows") > 0.75 * min_share * col("run_rows")
    )
    return heavy_hitters.select(INGESTION_TS_COL, "station", "run_rows", "approx_rows")
