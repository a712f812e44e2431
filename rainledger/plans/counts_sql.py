"""DuckDB reference SQL for the queries in :mod:`rainledger.plans.counts`."""

from rainledger.plans.shared_sql import (
    COUNT_AGGREGATES,
    CURRENT_ROWS_CTE,
    DAY,
    HAS_KEY,
    MISSING_COUNT,
    high_water_mark_sql,
)

_HIGH_WATER_MARK = high_water_mark_sql("station_missing_stats")

RECOMPUTE_STATION_STATS = (
    f"SELECT station, {COUNT_AGGREGATES} FROM observations GROUP BY station"
)

STATION_DELTAS = f"""
SELECT station, count(*) AS total_delta, {MISSING_COUNT} AS missing_delta
FROM observations WHERE ingestion_timestamp_ms > {_HIGH_WATER_MARK} GROUP BY station
"""

STATS_DRIFT_CHECK = f"""
SELECT coalesce(fresh.station, kept.station) AS station,
    fresh.total_observations AS recompute_total, kept.total_observations AS stats_total,
    fresh.missing_observations AS recompute_missing, kept.missing_observations AS stats_missing,
    fresh.missing_pct AS recompute_pct, kept.missing_pct AS stats_pct
FROM ({RECOMPUTE_STATION_STATS}) AS fresh FULL JOIN station_stats AS kept USING (station)
WHERE (recompute_total, recompute_missing) IS DISTINCT FROM (stats_total, stats_missing)
    OR abs(recompute_pct - stats_pct) > 1e-9
ORDER BY 1 NULLS FIRST, recompute_total NULLS FIRST, stats_total NULLS FIRST, stats_missing NULLS FIRST,
    stats_pct NULLS FIRST
LIMIT 50
"""

ADVANCE_HIGH_WATER_MARK = f"""
SELECT * FROM job_state WHERE pipeline_name IS DISTINCT FROM 'station_missing_stats'
UNION ALL
SELECT job.name, greatest({_HIGH_WATER_MARK}, (SELECT max(ingestion_timestamp_ms) FROM observations))
FROM (VALUES ('station_missing_stats')) AS job (name) LEFT JOIN job_state ON pipeline_name = job.name
"""

CONSUMER_BACKLOG = """
WITH marks AS (
    SELECT pipeline_name, coalesce(max(last_ingestion_timestamp_ms), 0) AS mark_ms
    FROM job_state WHERE pipeline_name IS NOT NULL GROUP BY ALL
)
SELECT pipeline_name, mark_ms, count(ingestion_timestamp_ms) AS pending_rows,
    count(DISTINCT ingestion_timestamp_ms) AS pending_runs, count(DISTINCT station) AS pending_stations,
    min(ingestion_timestamp_ms) AS oldest_pending_ms, coalesce(max(ingestion_timestamp_ms), mark_ms) AS next_mark_ms
FROM marks LEFT JOIN observations ON ingestion_timestamp_ms > mark_ms GROUP BY pipeline_name, mark_ms
"""

REPAIR_STATION_STATS = f"""
WITH truth AS (
    SELECT station, {COUNT_AGGREGATES} FROM observations WHERE ingestion_timestamp_ms BETWEEN 1 AND {_HIGH_WATER_MARK} GROUP BY station
),
paired AS (
    SELECT coalesce(truth.station, kept.station) AS station, count(kept.present) AS stored_rows,
        truth.total_observations, truth.missing_observations, truth.missing_pct,
        count(*) FILTER (kept.total_observations = truth.total_observations
            AND kept.missing_observations = truth.missing_observations
            AND abs(kept.missing_pct - truth.missing_pct) <= 1e-9) AS right_rows
    FROM truth FULL JOIN (SELECT *, true AS present FROM station_stats) AS kept
        ON truth.station IS NOT DISTINCT FROM kept.station
    GROUP BY ALL
)
SELECT station,
    CASE WHEN stored_rows = 0 THEN 'insert' WHEN total_observations IS NULL THEN 'delete' ELSE 'replace' END AS action,
    stored_rows, total_observations, missing_observations, missing_pct
FROM paired WHERE stored_rows <> 1 OR right_rows <> 1
"""

RETRACT_INGESTION_RUN = """
SELECT station, count(*) FILTER (withdrawn) AS removed_total,
    count(*) FILTER (withdrawn AND value = 99999) AS removed_missing,
    count(*) FILTER (NOT withdrawn) AS total_observations,
    count(*) FILTER (NOT withdrawn AND value = 99999) AS missing_observations,
    missing_observations / nullif(total_observations, 0) AS missing_pct
FROM (
    SELECT *, make_timestamp(ingestion_timestamp_ms * 1000)::DATE IS NOT DISTINCT FROM DATE '2010-03-10' AS withdrawn
    FROM observations
)
GROUP BY station HAVING removed_total > 0
"""

STATION_STATS_HISTORY = f"""
SELECT *, (sum(total_delta) OVER so_far)::BIGINT AS total_observations,
    (sum(missing_delta) OVER so_far)::BIGINT AS missing_observations,
    missing_observations / total_observations AS missing_pct
FROM (
    SELECT station, ingestion_timestamp_ms, count(*) AS total_delta, {MISSING_COUNT} AS missing_delta
    FROM observations WHERE ingestion_timestamp_ms > 0 GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY station ORDER BY ingestion_timestamp_ms)
"""

REFRESH_DAILY_STATS = f"""
SELECT station, {DAY} AS day, CASE WHEN bool_and(is_new) THEN 'insert' ELSE 'update' END AS action,
    count(*) FILTER (is_new) AS total_delta, {COUNT_AGGREGATES}
FROM (SELECT *, ingestion_timestamp_ms > {high_water_mark_sql("station_daily_stats")} AS is_new FROM observations)
WHERE station IS NOT NULL AND date IS NOT NULL AND ingestion_timestamp_ms > 0
GROUP BY station, day HAVING total_delta > 0
"""

DEDUPLICATED_STATION_STATS = f"""
WITH {CURRENT_ROWS_CTE}
SELECT *, ingested_missing / ingested_rows AS ingested_pct, missing_readings / readings AS reading_pct
FROM (
    SELECT station, count(*) AS ingested_rows, {MISSING_COUNT} AS ingested_missing
    FROM observations WHERE {HAS_KEY} GROUP BY station
)
JOIN (SELECT station, count(*) AS readings, {MISSING_COUNT} AS missing_readings FROM current_rows GROUP BY station)
USING (station)
"""
