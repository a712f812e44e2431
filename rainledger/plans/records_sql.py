"""DuckDB reference SQL for the queries in :mod:`rainledger.plans.records`."""

from rainledger.plans.shared_sql import (
    CURRENT_ROWS_CTE,
    HAS_KEY,
    MISSING_COUNT,
    FORMATTED_ATTRIBUTES,
    high_water_mark_sql,
    parse_records_sql,
)

NORMALIZE_RECORDS = f"""
SELECT record_id, station, datatype, date_ms AS date, replace(attributes, ',', '|') AS attributes,
    len(string_split(attributes, ',')) AS attribute_count, number AS value, rejected AS value_rejected,
    1272067200000 AS ingestion_timestamp_ms
FROM {parse_records_sql("raw_records")}
"""

QUARANTINE_RAW_RECORDS = f"""
WITH records AS {parse_records_sql("raw_records")}
SELECT record_id, 'no_station' AS reason, station AS raw_text, batch_ms
FROM records WHERE replace(coalesce(station, ''), ' ', '') = ''
UNION ALL
SELECT record_id, 'no_datatype', datatype, batch_ms FROM records WHERE replace(coalesce(datatype, ''), ' ', '') = ''
UNION ALL
SELECT record_id, 'bad_date', date, batch_ms FROM records WHERE date_ms IS NULL
UNION ALL
SELECT record_id, 'future_date', date, batch_ms FROM records WHERE date_ms > batch_ms
UNION ALL
SELECT record_id, 'bad_value', value, batch_ms FROM records WHERE rejected
"""

APPEND_RECORD_BATCHES = f"""
WITH facts AS (
    SELECT ingestion_timestamp_ms, date, attributes, value, false AS appended FROM observations
    UNION ALL
    SELECT batch_ms, date_ms, string_split(attributes, ','), number, true
    FROM {parse_records_sql("raw_records")} WHERE NOT rejected
)
SELECT ingestion_timestamp_ms, count(*) AS row_count, count(*) FILTER (appended) AS appended_rows,
    {MISSING_COUNT} AS missing_count, count(*) - count(date) AS null_dates,
    coalesce(sum(len(attributes)), 0)::BIGINT AS attribute_items
FROM facts GROUP BY ALL
"""

UPSERT_OBSERVATIONS = f"""
WITH {CURRENT_ROWS_CTE},
winners AS (
    SELECT * FROM (SELECT * REPLACE (date_ms AS date) FROM {parse_records_sql("raw_records")})
    WHERE {HAS_KEY} AND NOT rejected
    QUALIFY row_number() OVER (PARTITION BY station, datatype, date ORDER BY batch_ms DESC, record_id DESC) = 1
)
SELECT station, datatype, date,
    CASE WHEN target.station IS NULL THEN 'insert' WHEN target.value IS DISTINCT FROM number THEN 'update'
         ELSE 'same' END AS action,
    target.value AS old_value, number AS new_value, record_id
FROM winners LEFT JOIN current_rows AS target USING (station, datatype, date)
"""

CURRENT_OBSERVATIONS = f"""
SELECT *, count(*) OVER reading AS copies, min(ingestion_timestamp_ms) OVER reading AS first_stamp_ms
FROM (SELECT * REPLACE ({FORMATTED_ATTRIBUTES} AS attributes) FROM observations WHERE {HAS_KEY})
WINDOW reading AS (PARTITION BY station, datatype, date)
QUALIFY row_number() OVER (
    PARTITION BY station, datatype, date
    ORDER BY ingestion_timestamp_ms DESC NULLS LAST, value DESC NULLS LAST, attributes DESC NULLS LAST) = 1
"""

EXPORT_NEW_OBSERVATIONS = f"""
SELECT * REPLACE ({FORMATTED_ATTRIBUTES} AS attributes) FROM observations
WHERE ingestion_timestamp_ms > {high_water_mark_sql("weekly_report")}
"""
