"""DuckDB reference SQL for the queries in :mod:`rainledger.plans.source`."""

from rainledger.plans.shared_sql import (
    DOCUMENTS_CTE,
    FIRST_SUCCESSES_CTE,
    HAS_KEY,
    PAGED_SCAN_CTE,
    high_water_mark_sql,
    parse_records_sql,
    explode_records_sql,
)

PULL_OUTCOMES = f"""
WITH RECURSIVE {PAGED_SCAN_CTE}
SELECT pull_id, outcome, page_offset AS last_offset, pages_read, records_received, reported_count,
    reported_count - first_offset + 1 - records_received AS shortfall
FROM ended
"""

REFETCH_RANGES = f"""
WITH RECURSIVE {PAGED_SCAN_CTE},
asked AS (
    SELECT dataset_id, failed, start_date + unnest(range(end_date - start_date + 1))::INT AS day FROM ended
),
open_days AS (
    SELECT dataset_id, day, day - (row_number() OVER (PARTITION BY dataset_id ORDER BY day))::INT AS island
    FROM asked GROUP BY dataset_id, day HAVING bool_and(failed)
)
SELECT dataset_id, min(day) AS start_date, max(day) AS end_date, count(*) AS day_count
FROM open_days GROUP BY dataset_id, island
"""

# The inner query shadows api_pulls and api_responses with the refetch pulls and their responses.
REFETCH_FAILED_PULLS = f"""
WITH planned AS MATERIALIZED (
    SELECT row_number() OVER () AS pull_id, *, 1::BIGINT AS first_offset, 1000::BIGINT AS page_limit
    FROM (SELECT dataset_id, start_date + unnest(range(day_count))::INT AS day FROM ({REFETCH_RANGES}))
)
SELECT dataset_id, min(day) AS start_date, max(day) AS end_date, failed AS still_open,
    coalesce(sum(appended), 0)::BIGINT AS rows_appended
FROM (
    WITH RECURSIVE api_pulls AS (FROM planned),
    api_responses AS (FROM refetch_responses JOIN planned USING (dataset_id, day)),
    {PAGED_SCAN_CTE},
    delivered AS (
        SELECT pull_id, page FROM scan JOIN first_successes USING (pull_id, page_offset) JOIN ended USING (pull_id)
        WHERE scan.pages_read > 0 AND NOT failed
    )
    SELECT *, day - (row_number() OVER (PARTITION BY dataset_id, failed ORDER BY day))::INT AS island
    FROM ended LEFT JOIN (
        SELECT pull_id, count(*) AS appended FROM {parse_records_sql(explode_records_sql("delivered"))} WHERE NOT rejected GROUP BY 1
    ) USING (pull_id)
)
GROUP BY dataset_id, failed, island
"""

PULLS_BEHIND_MARK = f"""
WITH RECURSIVE {PAGED_SCAN_CTE}
SELECT * FROM (
    SELECT pull_id, dataset_id, ingestion_timestamp_ms,
        {high_water_mark_sql("station_missing_stats")} - ingestion_timestamp_ms AS behind_ms, records_received
    FROM ended WHERE NOT failed
)
WHERE behind_ms >= 0 AND records_received > 0
"""

DAILY_REQUEST_LATENCY = """
SELECT day, requests, requests - len(times) AS timeouts, times[(len(times) + 1) // 2] AS median_ms,
    times[(len(times) * 99 + 99) // 100] AS p99_ms
FROM (
    SELECT make_timestamp(epoch_us(requested_at))::DATE AS day, count(*) AS requests,
        coalesce(list(elapsed_ms ORDER BY elapsed_ms) FILTER (http_status IS NOT NULL), []) AS times
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses) GROUP BY day
)
"""

PAGE_RETRY_REPORT = """
WITH attempts AS (
    SELECT *, min(attempt) FILTER (http_status < 400 AND attempt BETWEEN 1 AND 3)
        OVER (PARTITION BY pull_id, page_offset) AS success,
        attempt >= 1 AND attempt < coalesce(success, 4) AS failed
    FROM (SELECT DISTINCT pull_id, page_offset, attempt, elapsed_ms, http_status FROM api_responses)
)
SELECT pull_id, count(DISTINCT page_offset) AS pages,
    count(DISTINCT page_offset) FILTER (success = 1) AS first_try,
    count(DISTINCT page_offset) FILTER (success > 1) AS recovered,
    count(DISTINCT page_offset) FILTER (success IS NULL) AS given_up,
    count(*) FILTER (failed) AS failed_attempts,
    count(*) FILTER (failed AND http_status IS NULL) AS timeouts,
    coalesce(sum(elapsed_ms) FILTER (failed), 0)::BIGINT AS wasted_ms
FROM attempts GROUP BY pull_id
"""

PAGE_FIELD_INVENTORY = f"""
WITH {DOCUMENTS_CTE},
fields AS (
    SELECT pull_id, page_offset, attempt, position, unnest(json_keys(record)) AS field_name,
        generate_subscripts(json_keys(record), 1) AS place, unnest(json_type(record, '$.*')) AS kind
    FROM {explode_records_sql("documents")}
),
last_fields AS (
    SELECT pull_id, field_name, arg_max(kind, place) AS kind
    FROM fields GROUP BY pull_id, page_offset, attempt, position, field_name
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS record_count, count(DISTINCT pull_id) AS pull_count,
    field_name IN ('station', 'datatype', 'date', 'attributes', 'value') AS is_declared
FROM last_fields GROUP BY ALL
"""

RECORDS_REPEATED_ACROSS_PAGES = f"""
WITH {FIRST_SUCCESSES_CTE}
SELECT pull_id, station, datatype, date, count(DISTINCT page_offset) AS page_count, count(*) AS copies,
    min(page_offset) AS first_page_offset, max(page_offset) AS last_page_offset
FROM {explode_records_sql("first_successes")} WHERE {HAS_KEY} GROUP BY ALL HAVING page_count > 1
"""

READ_PAGE_FILES = f"""
WITH {DOCUMENTS_CTE},
counted AS (SELECT *, (page ->> '$.metadata.resultset.count')::BIGINT AS reported_count FROM documents)
SELECT pull_id, page_offset, attempt, position, station, datatype, date, attributes, number AS value,
    rejected AS value_rejected, reported_count
FROM {parse_records_sql(explode_records_sql("counted"))}
"""
