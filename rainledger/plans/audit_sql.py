"""DuckDB reference SQL for the exact queries in :mod:`rainledger.plans.audit`."""

from rainledger.plans.shared_sql import (
    DAY,
    HAS_KEY,
    MISSING_COUNT,
    NETWORK,
    FORMATTED_ATTRIBUTES,
)

INGESTION_OVERVIEW = """
SELECT count(*) AS row_count,
    make_timestamp(min(date) * 1000) AS min_observation_ts, make_timestamp(max(date) * 1000) AS max_observation_ts,
    make_timestamp(min(ingestion_timestamp_ms) * 1000) AS first_ingest_ts,
    make_timestamp(max(ingestion_timestamp_ms) * 1000) AS last_ingest_ts
FROM observations
"""

LATEST_INGESTED_ROWS = f"""
SELECT * FROM (SELECT * REPLACE ({FORMATTED_ATTRIBUTES} AS attributes) FROM observations)
ORDER BY ingestion_timestamp_ms DESC NULLS LAST, station NULLS LAST, datatype NULLS LAST, date NULLS LAST,
    value NULLS LAST, attributes NULLS LAST
LIMIT 20
"""

INGESTION_RUN_SUMMARY = f"""
SELECT ingestion_timestamp_ms, count(*) AS row_count, {MISSING_COUNT} AS missing_count,
    count(DISTINCT station) AS station_count, min(date) AS min_date_ms, max(date) AS max_date_ms,
    count(*) FILTER (NOT keyed) AS keyless_rows, count(*) FILTER (keyed AND arrival = 1) AS new_readings,
    count(*) FILTER (keyed AND arrival > 1) AS repeated_rows
FROM (
    SELECT *, {HAS_KEY} AS keyed,
        row_number() OVER (PARTITION BY station, datatype, date ORDER BY ingestion_timestamp_ms) AS arrival
    FROM observations WHERE ingestion_timestamp_ms IS NOT NULL
)
GROUP BY ALL
"""

OBSERVATION_PROFILE = " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
    count(DISTINCT {column}) AS distinct_count,
    coalesce((SELECT count({column}) FROM observations GROUP BY {column} ORDER BY 1 DESC LIMIT 1), 0) AS top_count,
    min({numeric_expr})::BIGINT AS min_number, max({numeric_expr})::BIGINT AS max_number
FROM observations
"""
    for column, numeric_expr in [
        ("station", "NULL"),
        ("datatype", "NULL"),
        ("date", "date"),
        ("attributes", "NULL"),
        ("value", "value"),
        ("ingestion_timestamp_ms", "ingestion_timestamp_ms"),
    ]
)

OBSERVATION_REVISIONS = f"""
SELECT *,
    CASE WHEN old_value = 99999 AND new_value IS NOT NULL THEN 'filled'
         WHEN new_value = 99999 OR new_value IS NULL THEN 'withdrawn' ELSE 'corrected' END AS kind
FROM (
    SELECT station, datatype, date, ingestion_timestamp_ms,
        lag(ingestion_timestamp_ms) OVER runs AS previous_stamp_ms, lag(max(value)) OVER runs AS old_value,
        max(value) AS new_value
    FROM observations WHERE {HAS_KEY} AND ingestion_timestamp_ms IS NOT NULL
    GROUP BY station, datatype, date, ingestion_timestamp_ms
    WINDOW runs AS (PARTITION BY station, datatype, date ORDER BY ingestion_timestamp_ms)
)
WHERE previous_stamp_ms IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

MISSING_FILL_RATES = f"""
SELECT {NETWORK} AS network, count(*) AS missing_readings, count(wait) AS filled_readings,
    filled_readings / missing_readings AS filled_share, avg(wait) AS mean_fill_ms
FROM (
    SELECT station, min(ingestion_timestamp_ms) FILTER (value <> 99999) - min(ingestion_timestamp_ms) AS wait
    FROM observations WHERE {HAS_KEY} AND ingestion_timestamp_ms IS NOT NULL AND value IS NOT NULL
    GROUP BY station, datatype, date HAVING first(value ORDER BY ingestion_timestamp_ms, value = 99999) = 99999
)
GROUP BY network
"""

STATION_ID_VARIANTS = r"""
SELECT station, row_count, first(station) OVER gauge AS usual_id, first(row_count) OVER gauge AS usual_row_count
FROM (SELECT station, count(*) AS row_count FROM observations WHERE station IS NOT NULL GROUP BY station)
WINDOW gauge AS (PARTITION BY upper(regexp_replace(station, '[\s\pZ]', '', 'g')) ORDER BY row_count DESC, station)
QUALIFY station <> usual_id
"""

ARRIVAL_DELAYS = f"""
SELECT day, len(delays) AS readings, len([delay FOR delay IN delays IF delay > 172800000]) AS late_readings,
    delays[(readings + 1) // 2] AS median_delay_ms, delays[(readings * 95 + 99) // 100] AS p95_delay_ms,
    delays[readings] AS max_delay_ms
FROM (
    SELECT {DAY} AS day, list(first_stamp - date ORDER BY first_stamp - date) AS delays
    FROM (
        SELECT date, min(ingestion_timestamp_ms) AS first_stamp FROM observations
        WHERE {HAS_KEY} AND ingestion_timestamp_ms IS NOT NULL GROUP BY station, datatype, date
    )
    GROUP BY day
)
"""

ATTRIBUTE_FLAG_COUNTS = f"""
SELECT datatype, position, flag, count(*) AS row_count, {MISSING_COUNT} AS missing_count,
    missing_count / row_count AS missing_pct, count(DISTINCT station) AS station_count
FROM (SELECT *, unnest(attributes) AS flag, generate_subscripts(attributes, 1)::INT AS position FROM observations)
WHERE flag <> '' GROUP BY datatype, position, flag
"""
