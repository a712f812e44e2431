"""DuckDB reference SQL for the queries in :mod:`rainledger.plans.nightly`."""

from rainledger.plans.shared_sql import (
    COUNT_AGGREGATES,
    INGESTED_CTE,
    MISSING_COUNT,
    RETENTION_CUTOFF,
    location,
    high_water_mark_sql,
)

_STATS_MERGE_SQL = f"""
deltas AS (
    SELECT station, count(*) AS total, {MISSING_COUNT} AS missing FROM facts
    WHERE ingestion_timestamp_ms > {high_water_mark_sql("station_missing_stats")} GROUP BY station
)
SELECT * FROM station_stats ANTI JOIN deltas USING (station)
UNION ALL
SELECT station, total_observations + total, missing_observations + missing,
    (missing_observations + missing) / nullif(total_observations + total, 0)
FROM station_stats JOIN deltas USING (station)
UNION ALL
SELECT station, total, missing, missing / total FROM deltas ANTI JOIN station_stats USING (station)
"""

MERGE_STATION_STATS = f"WITH facts AS (SELECT * FROM observations), {_STATS_MERGE_SQL}"

FULL_ETL_RUN = f"""
WITH RECURSIVE {INGESTED_CTE},
facts AS (
    SELECT station, value, ingestion_timestamp_ms FROM observations
    UNION ALL
    SELECT station, value, ingestion_timestamp_ms FROM ingested
),
{_STATS_MERGE_SQL}
"""

CREATE_LAKE_TABLES = """
SELECT *, table_name = 'observations' AND column_name = 'ingestion_timestamp_ms' AS is_partition,
    CASE WHEN table_name = 'observations' THEN (SELECT count(*) FROM observations) ELSE 0 END AS row_count
FROM (VALUES
    ('observations', 'station', 1, 'string'),
    ('observations', 'datatype', 2, 'string'),
    ('observations', 'date', 3, 'bigint'),
    ('observations', 'attributes', 4, 'array<string>'),
    ('observations', 'value', 5, 'bigint'),
    ('observations', 'ingestion_timestamp_ms', 6, 'bigint'),
    ('station_stats', 'station', 1, 'string'),
    ('station_stats', 'total_observations', 2, 'bigint'),
    ('station_stats', 'missing_observations', 3, 'bigint'),
    ('station_stats', 'missing_pct', 4, 'double'),
    ('job_state', 'pipeline_name', 1, 'string'),
    ('job_state', 'last_ingestion_timestamp_ms', 2, 'bigint')
) AS declared (table_name, column_name, position, data_type)
"""

INGEST_API_PAGES = f"WITH RECURSIVE {INGESTED_CTE} SELECT * FROM ingested"

MAINTAIN_LAKE_TABLES = f"""
WITH small AS (
    SELECT DISTINCT * FROM lake_files WHERE removed_sequence IS NULL AND size_bytes < 104857600
),
to_compact AS (SELECT * FROM small QUALIFY count(*) OVER (PARTITION BY table_name, partition_ms) > 1),
versions AS (
    SELECT *, committed_at < {RETENTION_CUTOFF}
        AND sequence_number < max(sequence_number) OVER (PARTITION BY table_name) AS expired
    FROM lake_snapshots
),
needed AS (
    SELECT {location("file_path")} AS location FROM lake_files f
    WHERE removed_sequence IS NULL OR EXISTS (
        SELECT 1 FROM versions v WHERE v.table_name = f.table_name AND NOT v.expired
            AND v.sequence_number >= f.added_sequence AND v.sequence_number < f.removed_sequence)
),
to_remove AS (
    SELECT * FROM lake_objects
    WHERE modified_at < {RETENTION_CUTOFF} AND {location("path")} NOT IN (SELECT location FROM needed)
)
SELECT name AS table_name,
    (SELECT count(*) FROM to_compact WHERE table_name = name) AS files_to_compact,
    (SELECT count(*) FROM versions WHERE table_name = name AND expired) AS snapshots_expired,
    (SELECT count(*) FROM versions WHERE table_name = name AND NOT expired) AS snapshots_kept,
    (SELECT count(*) FROM to_remove WHERE table_name = name) AS objects_to_remove,
    (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM to_remove WHERE table_name = name) AS bytes_to_remove
FROM (
    SELECT table_name FROM lake_snapshots UNION SELECT table_name FROM lake_files
    UNION SELECT table_name FROM lake_objects
) AS known (name)
WHERE name IS NOT NULL
"""

RESUME_INGEST_AFTER_STOP = f"""
WITH RECURSIVE {INGESTED_CTE}
SELECT ingestion_timestamp_ms, count(*) AS row_count, {MISSING_COUNT} AS missing_count,
    count(DISTINCT station) AS station_count
FROM ingested GROUP BY ALL
"""

RESUME_STATS_AFTER_STOP = f"""
SELECT station, {COUNT_AGGREGATES}, (SELECT max(ingestion_timestamp_ms) FROM observations) AS mark_ms
FROM observations WHERE ingestion_timestamp_ms > 0 GROUP BY station
"""

READ_TABLES_BY_NAME = """
WITH stations AS (
    SELECT station, count(*) AS held, count(*) FILTER (ingestion_timestamp_ms > 0) AS merged,
        max(ingestion_timestamp_ms) AS newest
    FROM observations GROUP BY station
)
SELECT 'created' AS stage, 0::BIGINT AS fact_rows, 0::BIGINT AS stats_rows, NULL::BIGINT AS mark_ms,
    0::BIGINT AS drift_rows
UNION ALL
SELECT 'appended', coalesce(sum(held), 0)::BIGINT, 0, NULL, count(*) FROM stations
UNION ALL
SELECT unnest(['merged', 'staged', 'rewritten']), coalesce(sum(held), 0)::BIGINT, count(*) FILTER (merged > 0),
    greatest(max(newest), 0),
    count(*) FILTER (station IS NULL OR merged < held) + count(*) FILTER (station IS NULL AND merged > 0)
FROM stations
"""
