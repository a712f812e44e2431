"""DuckDB reference SQL for the output tables of the jobs in :mod:`rainledger.plans.streams`."""

from rainledger.plans.counts_sql import RECOMPUTE_STATION_STATS
from rainledger.plans.shared_sql import (
    COUNT_AGGREGATES,
    FIRST_SUCCESSES_CTE,
    HAS_KEY,
    NETWORK,
    parse_records_sql,
    explode_records_sql,
)

STREAM_STATION_STATS = RECOMPUTE_STATION_STATS

STREAM_HOURLY_MISSING_SHARE = f"""
SELECT {NETWORK} AS network, floor(date / 3600000)::BIGINT * 3600000 AS hour_start_ms, {COUNT_AGGREGATES}
FROM observations WHERE station IS NOT NULL AND date IS NOT NULL GROUP BY network, hour_start_ms
"""

STREAM_STATION_STATUS = f"""
SELECT station, datatype, date AS last_date_ms, ingestion_timestamp_ms AS last_stamp_ms, value AS latest_value,
    value IS NOT DISTINCT FROM 99999 AS is_missing,
    max(date) FILTER (value <> 99999) OVER (PARTITION BY station, datatype) AS last_good_ms
FROM observations WHERE {HAS_KEY} AND date <= ingestion_timestamp_ms
QUALIFY row_number() OVER (
    PARTITION BY station, datatype ORDER BY date DESC, ingestion_timestamp_ms DESC, value DESC NULLS LAST) = 1
"""

STREAM_OUTAGE_SESSIONS = """
WITH steps AS (
    SELECT station, date, date - lag(date) OVER (PARTITION BY station ORDER BY date) AS step
    FROM observations WHERE station IS NOT NULL AND date IS NOT NULL AND value = 99999
)
SELECT station, min(date) AS start_ms, max(date) AS end_ms, count(*) AS row_count
FROM (SELECT *, count(*) FILTER (step > 1800000) OVER (PARTITION BY station ORDER BY date) AS outage FROM steps)
GROUP BY station, outage
"""

STREAM_DISTINCT_RECORDS = f"""
SELECT DISTINCT station, datatype, date_ms AS date, number AS value FROM {parse_records_sql("raw_records")}
WHERE station IS NOT NULL AND datatype IS NOT NULL AND date_ms IS NOT NULL AND NOT rejected
"""

STREAM_SOURCE_ERROR_RATE = """
SELECT period_start_ms, count(*) AS attempts, count(*) - count(http_status) AS timeouts,
    count(*) FILTER (http_status >= 400) AS errors, (timeouts + errors) / attempts AS failure_pct
FROM (
    SELECT http_status, (floor(epoch_us(requested_at) / 600000000)::BIGINT - unnest([0, 1, 2])) * 600000
        AS period_start_ms
    FROM (SELECT DISTINCT pull_id, page_offset, attempt, requested_at, http_status FROM api_responses)
)
GROUP BY period_start_ms
"""

STREAM_INGEST_RESPONSES = f"""
WITH {FIRST_SUCCESSES_CTE}
SELECT pull_id, page_offset, position, station, datatype, date_ms AS date,
    replace(attributes, ',', '|') AS attributes, number AS value, ingestion_timestamp_ms
FROM {parse_records_sql(explode_records_sql("first_successes"))} JOIN api_pulls USING (pull_id) WHERE NOT rejected
"""

STREAM_PAGES_TO_STATS = f"""
SELECT station, {COUNT_AGGREGATES}
FROM (SELECT station, value FROM observations UNION ALL SELECT station, value FROM ({STREAM_INGEST_RESPONSES}))
GROUP BY station
"""
