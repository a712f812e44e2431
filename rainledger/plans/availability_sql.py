"""DuckDB reference SQL for the exact queries in :mod:`rainledger.plans.availability`."""

from rainledger.plans.shared_sql import (
    COUNT_AGGREGATES,
    CURRENT_ROWS_CTE,
    DAY,
    IN_REPORT_PERIOD,
    MISSING_COUNT,
    MONTH,
    NETWORK,
)

_DATED_CTE = f"""dated AS (
    SELECT *, {DAY} AS day, {MONTH} AS month, {NETWORK} AS network
    FROM observations WHERE station IS NOT NULL AND date IS NOT NULL
)"""

REPORTING_GAPS = f"""
SELECT station, date AS last_seen_ms, lead(date) OVER (PARTITION BY station ORDER BY date) AS next_seen_ms,
    coalesce(next_seen_ms, epoch_ms(TIMESTAMP '2010-04-01')) - date AS gap_ms
FROM (SELECT DISTINCT station, date FROM observations WHERE station IS NOT NULL AND {IN_REPORT_PERIOD})
QUALIFY gap_ms > 172800000
"""

STATION_DAY_COVERAGE = f"""
WITH {CURRENT_ROWS_CTE},
counted AS (SELECT *, {DAY} AS day FROM current_rows WHERE {IN_REPORT_PERIOD}),
calendar AS (
    SELECT station, DATE '2010-01-01' + unnest(range(90))::INT AS day FROM (SELECT DISTINCT station FROM counted)
)
SELECT station, day, count(date) AS readings, {MISSING_COUNT} AS missing_readings,
    CASE WHEN readings = 0 THEN 'silent' WHEN missing_readings = readings THEN 'all_missing'
         WHEN missing_readings > 0 THEN 'partial' ELSE 'clean' END AS status
FROM calendar LEFT JOIN counted USING (station, day) GROUP BY station, day
"""

MISSING_SHARE_ROLLUP = f"""
WITH {_DATED_CTE}
SELECT CASE grouping(month, network, station) WHEN 0 THEN 'station' WHEN 1 THEN 'network' WHEN 3 THEN 'month'
        ELSE 'all' END AS level,
    month, network, station, count(*) AS total_observations, {MISSING_COUNT} AS missing_observations,
    missing_observations / nullif(total_observations, 0) AS missing_pct, count(DISTINCT station) AS station_count
FROM dated GROUP BY ROLLUP (month, network, station)
"""

WORST_STATIONS_BY_MONTH = f"""
WITH {_DATED_CTE}
SELECT month,
    (row_number() OVER (PARTITION BY month ORDER BY missing_pct DESC, total_observations DESC, station))::INT AS place,
    station, total_observations, missing_observations, missing_pct
FROM (SELECT month, station, {COUNT_AGGREGATES} FROM dated GROUP BY month, station)
WHERE total_observations >= 30 AND missing_observations > 0 QUALIFY place <= 10
"""

ROLLING_MISSING_SHARE = f"""
WITH {_DATED_CTE},
days AS (SELECT station, day, count(*) AS total, {MISSING_COUNT} AS missing FROM dated GROUP BY station, day),
pairs AS (
    SELECT station, today.day, other.total, other.missing, today.day - other.day < 7 AS this_week
    FROM days AS today JOIN days AS other USING (station) WHERE today.day - other.day BETWEEN 0 AND 13
)
SELECT station, day, (sum(total) FILTER (this_week))::BIGINT AS week_total,
    (sum(missing) FILTER (this_week))::BIGINT AS week_missing, week_missing / week_total AS week_pct,
    sum(missing) FILTER (NOT this_week) / sum(total) FILTER (NOT this_week) AS previous_week_pct
FROM pairs GROUP BY station, day
"""

MISSING_STREAKS = f"""
WITH {CURRENT_ROWS_CTE}
SELECT station, datatype, min(date) AS start_ms, max(date) AS end_ms, count(*) AS readings,
    last(next_date ORDER BY date) AS recovered_ms
FROM (
    SELECT *, lead(date) OVER series AS next_date,
        count(*) FILTER (value IS DISTINCT FROM 99999) OVER series AS breaks
    FROM current_rows WINDOW series AS (PARTITION BY station, datatype ORDER BY date)
)
WHERE value = 99999 GROUP BY station, datatype, breaks
"""

INTERPOLATE_MISSING_LEVELS = f"""
WITH {CURRENT_ROWS_CTE},
measured AS (SELECT * FROM current_rows WHERE datatype = 'LEVEL' AND value BETWEEN 0 AND 99998),
holes AS (SELECT * FROM current_rows WHERE datatype = 'LEVEL' AND value = 99999)
SELECT h.station, h.date, b.date AS before_ms, b.value AS before_value, a.date AS after_ms, a.value AS after_value,
    CASE WHEN a.value >= b.value THEN b.value + (a.value - b.value) * (h.date - b.date) / (a.date - b.date) END
        AS estimate
FROM holes h
ASOF LEFT JOIN measured b ON b.station = h.station AND h.date > b.date
ASOF LEFT JOIN measured a ON a.station = h.station AND h.date < a.date
"""

SHARED_OUTAGE_GROUPS = f"""
WITH RECURSIVE steps AS (
    SELECT station, date, date - lag(date) OVER (PARTITION BY station ORDER BY date) AS step
    FROM observations WHERE station IS NOT NULL AND date IS NOT NULL AND datatype = 'RAIN' AND value = 99999
    GROUP BY station, date
),
outages AS (
    SELECT station, {NETWORK} AS network, min(date) AS start_ms, max(date) AS end_ms
    FROM (SELECT *, count(*) FILTER (step > 900000) OVER (PARTITION BY station ORDER BY date) AS outage FROM steps)
    GROUP BY station, outage HAVING count(*) >= 3
),
links AS MATERIALIZED (
    SELECT DISTINCT a.station, b.station AS other
    FROM outages a JOIN outages b USING (network, start_ms, end_ms) WHERE a.station <> b.station
),
reached AS (
    SELECT station, other FROM links
    UNION
    SELECT reached.station, links.other FROM reached JOIN links ON links.station = reached.other
)
SELECT station, min(other) AS group_station, count(*) AS group_size FROM reached GROUP BY station
"""
