"""DuckDB reference SQL for the queries in :mod:`rainledger.plans.storage`."""

from rainledger.plans.shared_sql import DAY, MISSING_COUNT, RETENTION_CUTOFF, location

_LOCATIONS_CTE = f"""
files AS (SELECT DISTINCT *, {location("file_path")} AS location FROM lake_files),
objects AS (SELECT *, {location("path")} AS location FROM lake_objects)
"""

COMPACTION_PLAN = """
SELECT table_name, partition_ms, count(*) AS small_files, sum(size_bytes)::BIGINT AS small_bytes,
    sum(record_count)::BIGINT AS record_count, greatest(ceil(small_bytes / 536870912), 1)::BIGINT AS target_files
FROM (SELECT DISTINCT * FROM lake_files) WHERE removed_sequence IS NULL AND size_bytes < 104857600
GROUP BY table_name, partition_ms HAVING small_files > 1
"""

REPARTITION_BY_OBSERVATION_DAY = f"""
SELECT {DAY} AS day, count(*) AS row_count, {MISSING_COUNT} AS missing_count,
    count(DISTINCT ingestion_timestamp_ms) AS run_count, min(ingestion_timestamp_ms) AS first_stamp_ms,
    max(ingestion_timestamp_ms) AS last_stamp_ms
FROM observations GROUP BY ALL
"""

EXPIRED_SNAPSHOTS = f"""
SELECT snapshot_id, table_name, sequence_number,
    (epoch_us(TIMESTAMPTZ '2010-04-24 00:00:00+00') - epoch_us(committed_at)) // 86400000000 AS age_days,
    first(snapshot_id) OVER (PARTITION BY table_name ORDER BY sequence_number DESC, snapshot_id DESC)
        AS current_snapshot_id
FROM lake_snapshots
QUALIFY committed_at < {RETENTION_CUTOFF} AND sequence_number < max(sequence_number) OVER (PARTITION BY table_name)
"""

ORPHAN_FILES = f"""
WITH {_LOCATIONS_CTE}
SELECT path, table_name, size_bytes FROM objects
WHERE table_name IS NOT NULL AND modified_at < {RETENTION_CUTOFF} AND location NOT IN (
    SELECT location FROM files f WHERE removed_sequence IS NULL OR EXISTS (
        SELECT 1 FROM lake_snapshots s WHERE s.table_name = f.table_name
            AND s.sequence_number >= f.added_sequence AND s.sequence_number < f.removed_sequence))
"""

DAMAGED_DATA_FILES = f"""
WITH {_LOCATIONS_CTE}
SELECT file_path, f.table_name, CASE WHEN count(path) = 0 THEN 'absent' ELSE 'wrong_size' END AS problem,
    f.size_bytes AS expected_bytes, max(o.size_bytes) AS found_bytes, record_count
FROM files f LEFT JOIN objects o USING (location) WHERE removed_sequence IS NULL
GROUP BY file_path, f.table_name, f.size_bytes, record_count HAVING count(*) FILTER (o.size_bytes = f.size_bytes) = 0
"""

STORAGE_USAGE = f"""
WITH {_LOCATIONS_CTE}
SELECT table_name,
    CASE WHEN location IN (SELECT location FROM files WHERE removed_sequence IS NULL) THEN 'live'
         WHEN location IN (SELECT location FROM files) THEN 'history'
         WHEN table_name IS NULL THEN 'staged' ELSE 'unreferenced' END AS category,
    count(*) AS object_count, sum(size_bytes)::BIGINT AS size_bytes,
    coalesce(sum(size_bytes) FILTER (modified_at < {RETENTION_CUTOFF}), 0)::BIGINT AS old_bytes
FROM objects GROUP BY 1, 2
"""

SNAPSHOT_SIZES = """
SELECT snapshot_id, table_name, sequence_number, count(*) FILTER (held) AS file_count,
    coalesce(sum(record_count) FILTER (held), 0)::BIGINT AS record_count,
    coalesce(sum(size_bytes) FILTER (held), 0)::BIGINT AS size_bytes,
    count(*) FILTER (added_sequence = sequence_number) AS files_added,
    count(*) FILTER (removed_sequence = sequence_number) AS files_removed
FROM (
    SELECT *, added_sequence <= sequence_number AND coalesce(removed_sequence > sequence_number, true) AS held
    FROM lake_snapshots LEFT JOIN (SELECT DISTINCT * FROM lake_files) USING (table_name)
)
GROUP BY snapshot_id, table_name, sequence_number
"""

TABLE_WRITE_AMPLIFICATION = """
SELECT table_name, coalesce(sum(size_bytes) FILTER (NOT rewritten), 0)::BIGINT AS appended_bytes,
    coalesce(sum(size_bytes) FILTER (rewritten), 0)::BIGINT AS rewritten_bytes,
    (appended_bytes + rewritten_bytes) / nullif(appended_bytes, 0) AS amplification
FROM (
    SELECT table_name, file_path, size_bytes, bool_or(operation <> 'append') AS rewritten
    FROM lake_files JOIN lake_snapshots USING (table_name) WHERE sequence_number = added_sequence GROUP BY ALL
)
GROUP BY table_name
"""

SNAPSHOT_LINEAGE = """
WITH RECURSIVE links AS MATERIALIZED (
    SELECT child.snapshot_id, child.parent_id, child.operation
    FROM lake_snapshots child JOIN lake_snapshots parent ON parent.snapshot_id = child.parent_id
        AND parent.table_name = child.table_name AND parent.sequence_number < child.sequence_number
),
chains AS (
    SELECT snapshot_id, snapshot_id AS root_snapshot_id, 0::BIGINT AS depth, parent_id IS NULL AS complete,
        (operation <> 'append')::BIGINT AS rewrites
    FROM lake_snapshots ANTI JOIN links USING (snapshot_id)
    UNION ALL
    SELECT links.snapshot_id, root_snapshot_id, depth + 1, complete, rewrites + (operation <> 'append')::INT
    FROM chains JOIN links ON links.parent_id = chains.snapshot_id
)
SELECT * FROM chains
"""
