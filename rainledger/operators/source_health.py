"""Source health metrics from the request log: retries, schema drift, pagination shifts and coverage gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    lower,
    map_keys,
    posexplode,
    reverse,
    row_number,
    schema_of_variant,
    sort_array,
    struct,
    substring_index,
    transform,
    unix_date,
    unix_millis,
    when,
    window,
    zeroifnull,
)

from rainledger.functions.clock import utc_day
from rainledger.functions.parsing import with_pushdown_barrier
from rainledger.operators.hot_keys import skew_safe_join
from rainledger.operators.paging import has_failed
from rainledger.operators.ranks import (
    percentile_rank,
    rank_distinct_values,
    value_at_rank,
)
from rainledger.schemas import PAGE_KEY, READING_KEY, INGESTION_TS_COL
from rainledger.session import materialize, overridden
from rainledger.sources.pages import (
    MAX_ATTEMPTS,
    RECORD_FIELDS,
    first_successes,
    filter_successful_responses,
    parse_pages,
    is_successful,
)


def build_retry_report(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Count each pull's pages that succeeded first try, on retry or never, and the time lost to failures.

    Only attempts within ``max_attempts`` and before a page's first success count as failures.
    """
    attempt = col("attempt")
    is_within_limit = attempt.between(1, max_attempts)
    failure = struct(
        "attempt", col("http_status").isNull().alias("timed_out"), "elapsed_ms"
    )
    # Duplicate log rows are identical, so each page's set has at most max_attempts entries.
    pages = responses.groupBy(*PAGE_KEY).agg(
        F.min(when(is_within_limit & is_successful(), attempt)).alias("success"),
        collect_set(when(is_within_limit & ~is_successful(), failure)).alias(
            "failures"
        ),
    )
    first_success = col("success")
    prior_failures = F.filter(
        "failures",
        lambda entry: first_success.isNull() | (entry["attempt"] < first_success),
    )
    wasted_ms = aggregate(
        "failures", lit(0).cast("long"), lambda acc, entry: acc + entry["elapsed_ms"]
    )
    return (
        pages.withColumn("failures", prior_failures)
        .groupBy("pull_id")
        .agg(
            count("*").alias("pages"),
            count_if(first_success == 1).alias("first_try"),
            count_if(first_success > 1).alias("recovered"),
            count_if(first_success.isNull()).alias("given_up"),
            F.sum(array_size("failures")).alias("failed_attempts"),
            F.sum(
                array_size(F.filter("failures", lambda entry: entry["timed_out"]))
            ).alias("timeouts"),
            F.sum(wasted_ms).alias("wasted_ms"),
        )
    )


def build_field_inventory(responses: DataFrame) -> DataFrame:
    """Count records and pulls per field name and JSON type, and flag the fields declared in the schema.

    Fields are counted without shuffling response bodies. Each count is then divided by the number
    of times its response was logged, to correct for duplicates.
    """
    request_key = [*PAGE_KEY, "attempt"]
    successes = filter_successful_responses(responses)
    pages = parse_pages(successes, record_type="map<string, variant>")
    records = pages.select(*request_key, explode("results").alias("record"))
    records_with_names = records.withColumn(
        "names_backward", reverse(map_keys("record"))
    )
    fields = records_with_names.select(
        *request_key,
        "names_backward",
        posexplode("record").alias("index", "field_name", "content")
    )
    # If a record has duplicate field names, keep only the last occurrence.
    position_from_end = array_position("names_backward", col("field_name"))
    deduped_fields = fields.filter(
        col("index") + position_from_end == array_size("names_backward")
    )
    field_counts = deduped_fields.groupBy(
        *request_key, "field_name", schema_of_variant("content").alias("spark_type")
    ).count()
    # By default, Spark rejects the whole page if an object nested in a record has duplicate keys.
    with overridden(
        responses.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"
    ):
        field_counts = materialize(field_counts, "fields")
    deduped_count = call_function("div", "count", "copies")
    return (
        skew_safe_join(
            field_counts,
            successes.groupBy(*request_key).agg(count("*").alias("copies")),
            request_key,
        )
        .groupBy("field_name", _json_type(col("spark_type")).alias("json_type"))
        .agg(
            F.sum(deduped_count).alias("record_count"),
            count_distinct("pull_id").alias("pull_count"),
        )
        .withColumn("is_declared", col("field_name").isin(*RECORD_FIELDS))
    )


def _json_type(spark_type: Column) -> Column:
    base_type = lower(substring_index(spark_type, "<", 1))
    is_json_type = base_type.isin("string", "boolean", "object", "array")
    return (
        when(is_json_type, base_type)
        .when(base_type == "void", "null")
        .otherwise("number")
    )


def find_cross_page_duplicates(responses: DataFrame) -> DataFrame:
    """Find readings returned on multiple pages of one pull, e.g. when offsets shift during pagination.

    Pages are counted by flagging a reading's first occurrence on each page. A distinct count
    would instead keep all of a task's records in three hash tables at once.
    """
    keys = transform(
        "results",
        lambda record: struct(*[record[name].alias(name) for name in READING_KEY]),
    )
    pages = parse_pages(first_successes(responses)).select(
        *PAGE_KEY, with_pushdown_barrier(sort_array(keys)).alias("keys")
    )
    flagged_keys = transform(
        "keys",
        lambda key, i: key.withField("is_first", ~key.eqNullSafe(get("keys", i - 1))),
    )
    return (
        pages.select(*PAGE_KEY, inline(flagged_keys))
        .dropna(subset=READING_KEY)
        .groupBy("pull_id", *READING_KEY)
        .agg(
            count_if("is_first").alias("page_count"),
            count("*").alias("copies"),
            F.min("page_offset").alias("first_page_offset"),
            F.max("page_offset").alias("last_page_offset"),
        )
        .filter(col("page_count") > 1)
    )


def find_unfetched_ranges(outcomes: DataFrame) -> DataFrame:
    """Find each dataset's date ranges that a failed pull requested and no successful pull covered.

    Uses a sweep line: each pull adds 1 to the failed or successful count on its first day and subtracts
    1 after its last. Cost scales with the number of pulls, and each window partition has at most one row per day.
    """
    boundaries = array(
        struct(unix_date("start_date").alias("day"), lit(1).alias("step")),
        struct((unix_date("end_date") + 1).alias("day"), lit(-1).alias("step")),
    )
    valid_ranges = outcomes.filter(col("start_date") <= col("end_date"))
    events = valid_ranges.select(
        "dataset_id", has_failed().alias("failed"), inline(boundaries)
    )
    daily_deltas = events.groupBy("dataset_id", "day").agg(
        F.sum(when(col("failed"), col("step")).otherwise(0)).alias("wanted"),
        F.sum(when(~col("failed"), col("step")).otherwise(0)).alias("covered"),
    )

    day_window = Window.partitionBy("dataset_id").orderBy("day")
    is_gap = (F.sum("wanted").over(day_window) > 0) & (
        F.sum("covered").over(day_window) == 0
    )
    states = daily_deltas.select("dataset_id", "day", is_gap.alias("is_open"))
    lagged_states = states.withColumn(
        "was_open", lag("is_open", 1, False).over(day_window)
    )
    transitions = lagged_states.filter(col("is_open") != col("was_open"))
    gaps = transitions.withColumn("closes", lead("day").over(day_window)).filter(
        "is_open"
    )
    return gaps.select(
        "dataset_id",
        date_from_unix_date("day").alias("start_date"),
        date_from_unix_date(col("closes") - 1).alias("end_date"),
        (col("closes") - col("day")).cast("long").alias("day_count"),
    )


def summarize_refetched_ranges(outcomes: DataFrame, rejected: DataFrame) -> DataFrame:
    """Group a refetch's pulls into contiguous date ranges by ``still_open``, with their ``rows_appended``."""
    rejected_counts = rejected.groupBy("pull_id").agg(count("*").alias("rejected"))
    daily_pulls = outcomes.join(rejected_counts, "pull_id", "left").withColumn(
        "still_open", has_failed()
    )
    # Each window partition has at most one row per calendar day.
    row_num = row_number().over(
        Window.partitionBy("dataset_id", "still_open").orderBy("start_date")
    )
    by_range = daily_pulls.withColumn("run", unix_date("start_date") - row_num).groupBy(
        "dataset_id", "still_open", "run"
    )
    rows_appended = when(col("still_open"), 0).otherwise(
        col("records_received") - zeroifnull("rejected")
    )
    return by_range.agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.sum(rows_appended).alias("rows_appended"),
    ).select("dataset_id", "start_date", "end_date", "still_open", "rows_appended")


def find_pulls_behind_high_water_mark(
    outcomes: DataFrame, high_water_mark: Column | int
) -> DataFrame:
    """Find successful, non-empty pulls timestamped at or before the high-water mark, which merges will skip."""
    late_pulls = outcomes.withColumn(
        "behind_ms", high_water_mark - col(INGESTION_TS_COL)
    ).filter(col("behind_ms") >= 0)
    skipped_pulls = late_pulls.filter(~has_failed() & (col("records_received") > 0))
    return skipped_pulls.select(
        "pull_id", "dataset_id", INGESTION_TS_COL, "behind_ms", "records_received"
    )


def count_requests_by_window(
    attempts: DataFrame,
    window_duration: str = "30 minutes",
    slide_duration: str = "10 minutes",
) -> DataFrame:
    """Count attempts, timeouts and error responses per sliding window. Expects deduplicated log rows."""
    status = col("http_status")
    window_counts = attempts.groupBy(
        window("requested_at", window_duration, slide_duration)
    ).agg(
        count("*").alias("attempts"),
        count_if(status.isNull()).alias("timeouts"),
        count_if(status.isNotNull() & ~is_successful()).alias("errors"),
    )
    return window_counts.select(
        unix_millis("window.start").alias("period_start_ms"),
        "attempts",
        "timeouts",
        "errors",
    )


def add_request_counts(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Sum two :func:`count_requests_by_window` results and add the failed fraction as ``failure_pct``."""
    combined = more.unionByName(stored.select(*more.columns))
    sum_exprs = [F.sum(name).alias(name) for name in ("attempts", "timeouts", "errors")]
    failure_count = col("timeouts") + col("errors")
    return (
        combined.groupBy("period_start_ms")
        .agg(*sum_exprs)
        .withColumn("failure_pct", failure_count / col("attempts"))
    )


def compute_daily_latency(responses: DataFrame) -> DataFrame:
    """Compute request counts and exact latency percentiles per UTC day. Percentiles exclude timeouts."""
    attempts = responses.select(
        *PAGE_KEY, "attempt", "requested_at", "elapsed_ms", "http_status"
    ).distinct()
    dated_attempts = attempts.withColumn("day", utc_day(unix_millis("requested_at")))
    ranked_latencies = rank_distinct_values(
        dated_attempts.dropna(subset="http_status"), ["day"], "elapsed_ms"
    )
    percentiles = ranked_latencies.groupBy("day").agg(
        value_at_rank("elapsed_ms", percentile_rank(50)).alias("median_ms"),
        value_at_rank("elapsed_ms", percentile_rank(99)).alias("p99_ms"),
    )
    daily_counts = dated_attempts.groupBy("day").agg(
        count("*").alias("requests"), count_if(isnull("http_status")).alias("timeouts")
    )
    return daily_counts.join(percentiles, "day", "left")
