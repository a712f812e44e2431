"""End-to-end nightly pipeline: setup, ingestion, merge and maintenance."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rainledger.functions.readings import DEFAULT_STATS_CONFIG, StatsConfig
from rainledger.jobs.counts import merge_station_stats
from rainledger.jobs.ingest import IngestReport, Source, ingest_pulls
from rainledger.jobs.maintenance import maintain_lake
from rainledger.jobs.setup import DEFAULT_NAMES, LakeNames, create_tables
from rainledger.operators.marks import IncrementalRange
from rainledger.operators.snapshots import RETENTION_DAYS
from rainledger.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """A run's ingest report and the range of ingestion timestamps it merged."""

    ingested: IngestReport
    merged: IncrementalRange


def run_nightly(
    lake: Lake,
    pulls: DataFrame,
    source: Source,
    names: LakeNames = DEFAULT_NAMES,
    counting: StatsConfig = DEFAULT_STATS_CONFIG,
    retention_days: float = RETENTION_DAYS,
    now_ms: int | None = None,
) -> RunReport:
    """Create missing tables, ingest the pulls, merge the station stats and run table maintenance.

    The run stops at the first failed stage. Rerunning with the same pulls only does the remaining
    work. Version and file retention is evaluated as of ``now_ms``, which defaults to the current time.
    """
    log.info("Starting the nightly run on %s", lake.root)
    create_tables(lake, names)
    ingested = ingest_pulls(lake, pulls, source, names)
    merged = merge_station_stats(lake, names, counting)
    maintain_lake(lake, names, now_ms, retention_days)
    return RunReport(ingested, merged)
