"""Plan pulls from the paginated API. A pull is the sequence of pages for one dataset and date range."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
    xxhash64,
)

from rainledger.functions.clock import Period
from rainledger.schemas import API_RESPONSES, INGESTION_TS_COL

# The API's first record offset and maximum page size.
FIRST_OFFSET = 1
MAX_PAGE_LIMIT = 1000

_RANGE_COLUMNS = ("dataset_id", "start_date", "end_date")


def build_date_ranges(
    spark: SparkSession, dataset_ids: Iterable[str], period: Period
) -> DataFrame:
    """Build one date range per dataset covering ``period``, as input to :func:`plan_pulls`."""
    columns = (
        explode(lit(list(dataset_ids))),
        lit(period.first_day),
        lit(period.last_day),
    )
    return spark.range(1).select(*columns).toDF(*_RANGE_COLUMNS)


def split_into_daily_ranges(ranges_df: DataFrame) -> DataFrame:
    """Split date ranges into single days so that one failed day does not affect the others."""
    days_df = ranges_df.select(
        "dataset_id", explode(sequence(unix_date("start_date"), unix_date("end_date")))
    )
    return days_df.select(
        "dataset_id", date_from_unix_date("col"), date_from_unix_date("col")
    ).toDF(*_RANGE_COLUMNS)


def build_response_log(pulls_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Build a response log by joining responses to single-day pulls on ``dataset_id`` and ``day``."""
    pull_keys_df = pulls_df.select(
        "pull_id", "dataset_id", col("start_date").alias("day")
    )
    return responses_df.join(pull_keys_df, ["dataset_id", "day"]).select(
        *API_RESPONSES.names
    )


def plan_pulls(
    ranges_df: DataFrame,
    stamp_ms: int,
    first_offset: int = FIRST_OFFSET,
    page_limit: int = MAX_PAGE_LIMIT,
) -> DataFrame:
    """Plan one pull per distinct ``dataset_id``, ``start_date`` and ``end_date``.

    ``pull_id`` is a hash of those columns, the first offset and the run's ingestion timestamp,
    ``stamp_ms``. A run restarted with the same timestamp can therefore identify its completed pulls.
    """
    if first_offset < FIRST_OFFSET or not 1 <= page_limit <= MAX_PAGE_LIMIT:
        raise ValueError(
            f"offsets start at {FIRST_OFFSET}, and a page holds 1 to {MAX_PAGE_LIMIT} records"
        )
    settings = {
        "first_offset": first_offset,
        "page_limit": page_limit,
        INGESTION_TS_COL: stamp_ms,
    }
    distinct_ranges_df = ranges_df.select(*_RANGE_COLUMNS).distinct()
    pulls_df = distinct_ranges_df.withColumns(
        {name: lit(value).cast("long") for name, value in settings.items()}
    )
    return pulls_df.select(
        xxhash64(*_RANGE_COLUMNS, "first_offset", INGESTION_TS_COL).alias("pull_id"),
        "*",
    )
