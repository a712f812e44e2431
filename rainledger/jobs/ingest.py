"""Append records from the paginated API or from landed text files to the fact table.

Nothing is deduplicated here: the fact table records everything that was ingested.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    percentile_approx,
    when,
    zeroifnull,
)

from rainledger.errors import EmptyBatchError
from rainledger.functions.clock import EARLIEST_MS
from rainledger.jobs.setup import DEFAULT_NAMES, LakeNames
from rainledger.jobs.updates import append_to_log, get_affected_folders
from rainledger.operators.hot_keys import skew_safe_join
from rainledger.operators.normalize import to_valid_observations, rejected_records
from rainledger.operators.paging import (
    WITHDRAWN,
    get_delivered_pages,
    has_failed,
    with_outcomes,
)
from rainledger.operators.source_health import (
    find_unfetched_ranges,
    summarize_refetched_ranges,
)
from rainledger.schemas import API_PULLS, PAGE_KEY, INGESTION_TS_COL
from rainledger.session import cached
from rainledger.sources.endpoint import ServiceConfig
from rainledger.sources.lake import Change, Lake
from rainledger.sources.pages import (
    first_successes,
    explode_page_records,
    summarize_pages,
    parse_pages,
)
from rainledger.sources.pulls import (
    MAX_PAGE_LIMIT,
    plan_pulls,
    build_response_log,
    split_into_daily_ranges,
)

log = logging.getLogger(__name__)

# Pages come from the remote service, or from a log of its responses.
Source = ServiceConfig | DataFrame


@dataclass
class IngestReport:
    """Pull and row counts for one call to :func:`ingest_pulls`."""

    pulls: int = 0
    failed_pulls: int = 0
    appended_rows: int = 0
    rejected_records: int = 0


@dataclass(frozen=True)
class AppendReport:
    """Result of :func:`append_records`: appended rows, rejected rows and the timestamps of empty batches."""

    appended: DataFrame
    rejected: DataFrame
    refused_batches: list[int]


def append_observations(
    lake: Lake, df: DataFrame, names: LakeNames = DEFAULT_NAMES
) -> DataFrame:
    """Append rows to the fact table and return them as stored.

    Raises if the batch is empty or does not match the table's schema.
    """
    with lake.change("append") as change:
        return _append_non_empty(change, names, df)


def _append_non_empty(change: Change, names: LakeNames, df: DataFrame) -> DataFrame:
    partitions = change.append(names.observations, df)
    if not partitions:
        raise EmptyBatchError(f"no rows to append to {names.observations}")
    return change.read(names.observations, partitions)


def append_records(
    lake: Lake, raw_records: DataFrame, names: LakeNames = DEFAULT_NAMES
) -> AppendReport:
    """Normalise landed records and append each batch with its own ingestion timestamp, in a single pass.

    Invalid records go to a separate table. A batch with no valid rows is rejected and reported
    without blocking the other batches. The job fails if no batch has valid rows.
    """
    with lake.change("append landed records") as change:
        appended = _append_non_empty(
            change, names, to_valid_observations(raw_records, col("batch_ms"))
        )
        rejected = append_to_log(
            change,
            names.rejected_landed,
            rejected_records(raw_records).hint("rebalance"),
        )
    # Safe to collect: one row per batch, bounded by the fact table's partition count.
    empty_batches = (
        rejected.select("batch_ms")
        .distinct()
        .subtract(appended.select(INGESTION_TS_COL).distinct())
    )
    empty_batch_timestamps = sorted(batch_ms for (batch_ms,) in empty_batches.collect())
    if empty_batch_timestamps:
        log.warning(
            "Refused the batches stamped %s, which have no acceptable record",
            empty_batch_timestamps,
        )
    return AppendReport(appended, rejected, empty_batch_timestamps)


def get_unfinished_pulls(
    lake: Lake, pulls: DataFrame, names: LakeNames = DEFAULT_NAMES
) -> DataFrame:
    """Return pulls that are missing from the pull log or only logged as withdrawn. Failed pulls count as finished."""
    if names.pull_log not in lake.latest().tables:
        return pulls
    return pulls.join(
        lake.read(names.pull_log).filter(col("outcome") != WITHDRAWN), "pull_id", "anti"
    )


def ingest_pulls(
    lake: Lake,
    pulls: DataFrame,
    source: Source,
    names: LakeNames = DEFAULT_NAMES,
    steps: int = 1,
) -> IngestReport:
    """Read the pages of the unfinished pulls and append their records.

    Pull outcomes go to the pull log, API responses to the response log, and invalid records to a
    separate table. All are committed together with the facts, so each pull is appended atomically
    and a restart resumes with exactly the remaining pulls. A long ingest can be committed in
    several ``steps``, so that an interruption loses at most one step. An ingest that yields no rows
    raises ``EmptyBatchError``, unless it completes a run that has already ingested some.
    """
    report = IngestReport()
    with lake.change("ingest") as change:
        pending = get_unfinished_pulls(lake, pulls.select(*API_PULLS.names), names)
        for step_pulls in split_by_run(pending, steps):
            _ingest_step(change, step_pulls, source, names, report)
            if report.appended_rows:
                change.publish()
        if not report.appended_rows and not _has_previously_ingested_rows(
            change, names, pulls, pending
        ):
            raise EmptyBatchError(
                f"no rows to append to {names.observations}: {report}"
            )
    log.log(
        logging.WARNING if report.failed_pulls else logging.INFO,
        "Ingest finished: %s",
        report,
    )
    return report


def _has_previously_ingested_rows(
    change: Change, names: LakeNames, pulls: DataFrame, pending: DataFrame
) -> bool:
    """Return whether the runs of finished pulls have rows. If any pulls are pending, only their runs are checked."""
    finished_runs = pulls.join(pending.select("pull_id"), "pull_id", "anti").select(
        INGESTION_TS_COL
    )
    resumed_runs = (
        finished_runs
        if pending.isEmpty()
        else finished_runs.intersect(pending.select(INGESTION_TS_COL))
    )
    return bool(get_affected_folders(change, names.observations, resumed_runs))


def log_outcomes(
    lake: Lake, pulls: DataFrame, responses: DataFrame, names: LakeNames = DEFAULT_NAMES
) -> None:
    """Add externally ingested pulls to the pull log, so that their missing days can be refetched."""
    with lake.change("log outcomes") as change, cached(
        summarize_pages(responses)
    ) as pages:
        append_to_log(
            change,
            names.pull_log,
            with_outcomes(get_unfinished_pulls(lake, pulls, names), pages),
        )


def get_refetch_ranges(lake: Lake, names: LakeNames = DEFAULT_NAMES) -> DataFrame:
    """Return the date ranges requested by failed pulls that no other pull in the log has covered."""
    return find_unfetched_ranges(lake.read(names.pull_log))


def refetch_open_days(
    lake: Lake,
    source: Source,
    stamp_ms: int,
    names: LakeNames = DEFAULT_NAMES,
    page_limit: int = MAX_PAGE_LIMIT,
    by_day: bool = True,
) -> tuple[IngestReport, DataFrame]:
    """Backfill each missing day or date range. Return the report and the recovered and still missing ranges.

    ``source`` is the service, or its responses keyed by ``dataset_id`` and ``day``. The plan is
    committed before any page is read. Outcomes go to the pull log even if no rows are returned, so
    the next refetch only requests the days that are still missing.
    """
    ranges = get_refetch_ranges(lake, names)
    planned = plan_pulls(
        split_into_daily_ranges(ranges) if by_day else ranges,
        stamp_ms,
        page_limit=page_limit,
    )
    report = IngestReport()
    with lake.change("refetch") as change:
        pulls = change.store(
            names.planned_pulls, get_unfinished_pulls(lake, planned, names)
        )
        change.publish()
        page_source = (
            source
            if isinstance(source, ServiceConfig)
            else build_response_log(pulls, source)
        )
        outcomes, rejected = _ingest_step(change, pulls, page_source, names, report)
    log.log(
        logging.WARNING if report.failed_pulls else logging.INFO,
        "Refetch finished: %s",
        report,
    )
    return report, summarize_refetched_ranges(outcomes, rejected)


def split_by_run(pulls: DataFrame, steps: int) -> list[DataFrame]:
    """Split pulls into at most ``steps`` non-empty groups of whole runs, oldest first.

    A watermark passes each ingestion timestamp only once, so runs must not be split or reordered.
    """
    quantiles = percentile_approx(
        INGESTION_TS_COL, [step / steps for step in range(1, steps + 1)]
    )
    ends = sorted(set(pulls.agg(quantiles).first()[0] or []))
    starts = [EARLIEST_MS, *[end + 1 for end in ends]]
    return [
        pulls.filter(col(INGESTION_TS_COL).between(start, end))
        for start, end in zip(starts, ends, strict=False)
    ]


def _ingest_step(
    change: Change,
    pulls: DataFrame,
    source: Source,
    names: LakeNames,
    report: IngestReport,
) -> tuple[DataFrame, DataFrame]:
    """Ingest a batch of pulls and add its counts to ``report``. Return the outcomes and rejected records."""
    if isinstance(source, ServiceConfig):
        responses = source.fetch(
            pulls, store=partial(append_to_log, change, names.response_log)
        )
    else:
        responses = skew_safe_join(source, pulls.select("pull_id"), ["pull_id"], "semi")

    # Cache so each body is parsed once. Pages stay partitioned by page key, so joins on it do not shuffle them.
    with cached(
        parse_pages(first_successes(responses)).drop("malformed_body")
    ) as pages:
        outcomes = append_to_log(change, names.pull_log, with_outcomes(pulls, pages))
        totals = _summarize_outcomes(outcomes)
        delivered = pages.join(
            get_delivered_pages(outcomes, pages, INGESTION_TS_COL), list(PAGE_KEY)
        )
        records = explode_page_records(delivered, *PAGE_KEY, INGESTION_TS_COL)
        change.append(
            names.observations, to_valid_observations(records, col(INGESTION_TS_COL))
        )
        rejected = append_to_log(
            change, names.rejected_records, rejected_records(records).hint("rebalance")
        )

    rejected_count = rejected.count()
    report.pulls += totals.pulls
    report.failed_pulls += totals.failed_pulls
    report.appended_rows += totals.delivered_records - rejected_count
    report.rejected_records += rejected_count
    return outcomes, rejected


def _summarize_outcomes(outcomes: DataFrame) -> Row:
    return outcomes.agg(
        count("*").alias("pulls"),
        count_if(has_failed()).alias("failed_pulls"),
        zeroifnull(F.sum(when(~has_failed(), col("records_received")))).alias(
            "delivered_records"
        ),
    ).first()
