"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They use the simplest approach, such as scanning a pull's pages sequentially, to serve as an independent check.
"""

DAY = "make_timestamp(date * 1000)::DATE"
MONTH = f"date_trunc('month', {DAY})::DATE"
NETWORK = "split_part(station, ':', 1)"
HAS_KEY = "station IS NOT NULL AND datatype IS NOT NULL AND date IS NOT NULL"
IN_REPORT_PERIOD = f"{DAY} BETWEEN DATE '2010-01-01' AND DATE '2010-03-31'"
RETENTION_CUTOFF = "TIMESTAMPTZ '2010-04-17 00:00:00+00'"

MISSING_COUNT = "count(*) FILTER (value = 99999)"
COUNT_AGGREGATES = f"count(*) AS total_observations, {MISSING_COUNT} AS missing_observations, {MISSING_COUNT} / count(*) AS missing_pct"

FORMATTED_ATTRIBUTES = """CASE WHEN attributes IS NOT NULL
    THEN coalesce(array_to_string([coalesce(item, '') FOR item IN attributes], '|'), '') END"""

INTEGER_VALUE = r"""CASE WHEN regexp_full_match(value, '-?\d+(\.0+)?')
    THEN try_cast(split_part(value, '.', 1) AS BIGINT) END"""

CURRENT_ROWS_CTE = f"""current_rows AS (
    SELECT * FROM observations WHERE {HAS_KEY}
    QUALIFY row_number() OVER (
        PARTITION BY station, datatype, date
        ORDER BY ingestion_timestamp_ms DESC NULLS LAST, value DESC NULLS LAST) = 1
)"""

_DATE_PATTERN = (
    r"^(\d{4})(?:-(\d\d)(?:-(\d\d)"
    r"(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d+))?)?(?:Z|([+-])(\d\d):?(\d\d))?)?)?)?$"
)

# Deduplicated successful responses, with `page` null unless the body is a JSON object.
DOCUMENTS_CTE = """documents AS (
    SELECT DISTINCT pull_id, page_offset, attempt,
        CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS page
    FROM api_responses WHERE http_status < 400
)"""

FIRST_SUCCESSES_CTE = f"""{DOCUMENTS_CTE},
first_successes AS (
    SELECT * FROM documents WHERE attempt BETWEEN 1 AND 3
    QUALIFY attempt = min(attempt) OVER (PARTITION BY pull_id, page_offset)
)"""

# One row per page that a pull requests, in order. The last row has the outcome. Requires WITH RECURSIVE.
PAGED_SCAN_CTE = f"""{FIRST_SUCCESSES_CTE},
page_sizes AS MATERIALIZED (
    SELECT pull_id, page_offset, page IS NOT NULL AS is_object,
        (page ->> '$.metadata.resultset.count')::BIGINT AS stated,
        coalesce(json_array_length(page, '$.results'), 0)::BIGINT AS records
    FROM first_successes
),
scan AS (
    SELECT pull_id, page_limit, first_offset - page_limit AS page_offset, NULL::BIGINT AS reported_count,
        0::BIGINT AS pages_read, 0::BIGINT AS records_received, NULL::VARCHAR AS outcome
    FROM api_pulls
    UNION ALL
    SELECT s.pull_id, s.page_limit, s.page_offset + s.page_limit, coalesce(p.stated, s.reported_count),
        s.pages_read + coalesce(p.is_object::INT, 0), s.records_received + coalesce(p.records, 0),
        CASE WHEN p.is_object IS NULL THEN 'request_failed'
             WHEN NOT p.is_object THEN 'bad_body'
             WHEN coalesce(p.stated, s.reported_count) IS NULL THEN 'no_count'
             WHEN p.records = 0 THEN 'empty_page'
             WHEN s.page_offset + 2 * s.page_limit > coalesce(p.stated, s.reported_count) THEN 'complete' END
    FROM scan s LEFT JOIN page_sizes p ON p.pull_id = s.pull_id AND p.page_offset = s.page_offset + s.page_limit
    WHERE s.outcome IS NULL
),
ended AS (
    SELECT *, outcome IN ('request_failed', 'bad_body') AS failed
    FROM scan JOIN api_pulls USING (pull_id, page_limit) WHERE outcome IS NOT NULL
)"""


def high_water_mark_sql(job_name: str) -> str:
    """Return a scalar subquery for a job's high-water mark."""
    return f"(SELECT coalesce(max(last_ingestion_timestamp_ms), 0) FROM job_state WHERE pipeline_name = '{job_name}')"


def location(path: str) -> str:
    """Return an expression that strips the URI scheme from a path."""
    return f"CASE WHEN contains({path}, '://') THEN substr({path}, strpos({path}, '://') + 3) ELSE {path} END"


def explode_records_sql(documents: str) -> str:
    """Return a subquery that explodes documents into one row per ``record``, with its position and string fields."""
    return f"""(
    SELECT *, record ->> 'station' AS station, record ->> 'datatype' AS datatype, record ->> 'date' AS date,
        record ->> 'attributes' AS attributes, record ->> 'value' AS value
    FROM (
        SELECT * EXCLUDE (page, results), unnest(results) AS record, generate_subscripts(results, 1)::INT AS position
        FROM (SELECT *, json_extract(page, '$.results[*]') AS results FROM {documents})
    )
)"""


def parse_records_sql(records: str) -> str:
    """Return a subquery that parses raw string records, adding ``date_ms``, ``number`` and ``rejected``."""
    return f"""(
    SELECT * EXCLUDE (part), {INTEGER_VALUE} AS number, value IS NOT NULL AND number IS NULL AS rejected,
        CASE WHEN part.y <> '' AND greatest(part.h, part.zh) < '24' AND greatest(part.mi, part.s, part.zm) < '60'
        THEN epoch_ms(try(make_date(part.y::INT, coalesce(try_cast(part.mo AS INT), 1),
                                    coalesce(try_cast(part.d AS INT), 1))))
            + ('0' || part.h)::INT * 3600000 + ('0' || part.mi)::INT * 60000 + ('0' || part.s)::INT * 1000
            + rpad(part.fraction, 3, '0')::INT
            - (part.sign || '1')::INT * (('0' || part.zh)::INT * 3600000 + ('0' || part.zm)::INT * 60000)
        END AS date_ms
    FROM (
        SELECT *, regexp_extract(date, '{_DATE_PATTERN}',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'fraction', 'sign', 'zh', 'zm']) AS part
        FROM {records}
    )
)"""


# The rows appended by ingesting all pulls, with attributes formatted for display.
INGESTED_CTE = f"""{PAGED_SCAN_CTE},
delivered AS (
    SELECT page, ingestion_timestamp_ms
    FROM scan JOIN first_successes USING (pull_id, page_offset) JOIN ended USING (pull_id)
    WHERE scan.pages_read > 0 AND NOT failed
),
ingested AS (
    SELECT station, datatype, date_ms AS date, replace(attributes, ',', '|') AS attributes, number AS value,
        ingestion_timestamp_ms
    FROM {parse_records_sql(explode_records_sql("delivered"))} WHERE NOT rejected
)"""
