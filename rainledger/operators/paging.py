"""Determine where pagination ends for each pull, evaluating all pages in parallel.

A client reads a pull's pages sequentially, from ``first_offset`` in steps of ``page_limit``, and
stops at the first page with one of these outcomes, checked in this order:

``request_failed``  no request for the page succeeded in time
``bad_body``        the response body is not a JSON object
``no_count``        no page so far has reported the pull's total count
``empty_page``      the page has no records
``complete``        the next offset exceeds the latest reported total

The first two fail the pull, which then yields no records. Here there is no sequential dependency:
pages are parsed independently, and the stop conditions are applied to one small summary row per page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    when,
)

from rainledger.operators.hot_keys import (
    running_max,
    skew_safe_join,
    total,
    with_running_aggregates,
)
from rainledger.schemas import PAGE_KEY

# Overrides a pull's outcome when its run is retracted.
WITHDRAWN = "withdrawn"
FAILED_OUTCOMES = ("request_failed", "bad_body", WITHDRAWN)

OUTCOME_COLUMNS = (
    "outcome",
    "last_offset",
    "pages_read",
    "records_received",
    "reported_count",
    "shortfall",
)

# A pull's pages are sorted in blocks of 2**12.
_BLOCK_BITS = 12


def has_failed() -> Column:
    """Return whether a pull's ``outcome`` is a failure, meaning it yields no records."""
    return col("outcome").isin(*FAILED_OUTCOMES)


def with_outcomes(pulls: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each pull's pagination outcome, given the parsed first successful response for each page.

    ``last_offset`` is the offset at which pagination ended. ``pages_read`` and ``records_received``
    cover the well-formed pages up to that point, even if the pull then failed. ``reported_count`` is
    the latest total they reported, and ``shortfall`` is the number of expected records not received.
    """
    joined = pulls.join(
        _find_pagination_ends(_get_contiguous_pages(pulls, pages)), "pull_id", "left"
    )

    # If no page meets a stop condition, pagination ends at the first page with no successful response.
    has_stop_page = col("stop").isNotNull()
    last_page = coalesce("stop", "furthest")
    pages_seen = coalesce(last_page["page_number"], lit(0))
    end_page_number = when(has_stop_page, pages_seen).otherwise(pages_seen + 1)
    outcome = coalesce(last_page["outcome"], lit("request_failed"))
    records_received = coalesce(last_page["received"], lit(0))
    return joined.select(
        *pulls.columns,
        outcome.alias("outcome"),
        (col("first_offset") + (end_page_number - 1) * col("page_limit")).alias(
            "last_offset"
        ),
        when(outcome == "bad_body", pages_seen - 1)
        .otherwise(pages_seen)
        .alias("pages_read"),
        records_received.alias("records_received"),
        last_page["latest_count"].alias("reported_count"),
        (last_page["latest_count"] - col("first_offset") + 1 - records_received).alias(
            "shortfall"
        ),
    )


def get_delivered_pages(
    outcomes: DataFrame, pages: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the keys of the pages read by successful pulls, with each pull's ``extra_cols``."""
    successful_pulls = outcomes.filter(~has_failed())
    bounds = successful_pulls.select(
        "pull_id", "first_offset", "page_limit", "last_offset", *extra_cols
    )
    was_read = _is_expected_offset() & (col("page_offset") <= col("last_offset"))
    return (
        skew_safe_join(pages.select(*PAGE_KEY), bounds, ["pull_id"])
        .filter(was_read)
        .select(*PAGE_KEY, *extra_cols)
    )


def _is_expected_offset() -> Column:
    """Return whether a logged page has an offset that its pull would request."""
    offset = col("page_offset")
    first_offset = col("first_offset")
    return when(
        offset >= first_offset, (offset - first_offset) % col("page_limit") == 0
    )


def _get_contiguous_pages(pulls: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each pull's pages up to the first gap, with running counts and the latest reported total."""
    summaries = pages.select(
        "pull_id", "page_offset", "malformed", "reported_count", "record_count"
    )
    paging_params = pulls.select("pull_id", "first_offset", "page_limit")
    page_index = call_function(
        "div", col("page_offset") - col("first_offset"), "page_limit"
    )
    numbered = (
        summaries.join(paging_params, "pull_id")
        .filter(_is_expected_offset())
        .withColumn("page_number", page_index + 1)
    )
    reported_total = when(
        col("reported_count").isNotNull(), struct("page_number", "reported_count")
    )
    cumulative = with_running_aggregates(
        numbered,
        ["pull_id"],
        order="page_number",
        block=shiftright("page_number", _BLOCK_BITS),
        up_to={
            "pages_so_far": total(lit(1)),
            "received": total(col("record_count")),
            "last_stated": running_max(reported_total),
        },
    )
    contiguous = cumulative.filter(col("pages_so_far") == col("page_number"))
    return contiguous.withColumn("latest_count", col("last_stated.reported_count"))


def _find_pagination_ends(contiguous_pages: DataFrame) -> DataFrame:
    """Return each pull's first page that meets a stop condition, if any, and its last contiguous page."""
    latest_count = col("latest_count")
    outcome = (
        when(col("malformed"), "bad_body")
        .when(latest_count.isNull(), "no_count")
        .when(col("record_count") == 0, "empty_page")
        .when(col("page_offset") + col("page_limit") > latest_count, "complete")
    )
    page = struct("page_number", outcome.alias("outcome"), "received", "latest_count")
    return contiguous_pages.groupBy("pull_id").agg(
        F.min(when(outcome.isNotNull(), page)).alias("stop"),
        F.max(page).alias("furthest"),
    )
