"""DuckDB reference SQL for the exact queries in :mod:`rainledger.plans.rain`."""

from rainledger.plans.shared_sql import (
    CURRENT_ROWS_CTE,
    DAY,
    MISSING_COUNT,
    MONTH,
    NETWORK,
)

_RAIN_CTE = f"""{CURRENT_ROWS_CTE},
rain AS (
    SELECT station, date, value, {DAY} AS day, CASE WHEN value BETWEEN 0 AND 99998 THEN value END AS amount
    FROM current_rows WHERE datatype = 'RAIN'
)"""

_RAIN_DAYS_CTE = f"""{_RAIN_CTE},
days AS (
    SELECT station, day, {NETWORK} AS network, sum(amount)::BIGINT AS rain_total
    FROM rain WHERE amount IS NOT NULL GROUP BY station, day
)"""

DAILY_RAIN_TOTALS = f"""
WITH {_RAIN_CTE}
SELECT station, day, sum(amount)::BIGINT AS rain_total, max(amount) AS max_amount, count(amount) AS valid_readings,
    {MISSING_COUNT} AS missing_readings, count(*) - valid_readings - missing_readings AS invalid_readings
FROM rain GROUP BY station, day
"""

STORM_EVENTS = f"""
WITH {_RAIN_CTE},
wet AS (SELECT *, date - lag(date) OVER (PARTITION BY station ORDER BY date) AS step FROM rain WHERE amount > 0),
storms AS (
    SELECT station, min(date) AS start_ms, max(date) AS end_ms, count(*) AS wet_readings,
        sum(amount)::BIGINT AS rain_total, max(amount) AS peak_amount,
        first(date ORDER BY amount DESC, date) AS peak_ms
    FROM (SELECT *, count(*) FILTER (step > 21600000) OVER (PARTITION BY station ORDER BY date) AS storm FROM wet)
    GROUP BY station, storm
)
SELECT *, (
    SELECT count(*) FROM rain
    WHERE rain.station = storms.station AND value = 99999 AND date BETWEEN start_ms AND end_ms
) AS missing_readings
FROM storms
"""

PEAK_HOURLY_RAIN = f"""
WITH {_RAIN_CTE}
SELECT * FROM (
    SELECT station, {MONTH} AS month, date AS hour_end_ms, (sum(amount) OVER last_hour)::BIGINT AS rain_total,
        count(*) OVER last_hour AS readings
    FROM rain WHERE amount IS NOT NULL
    WINDOW last_hour AS (PARTITION BY station ORDER BY date RANGE BETWEEN 3599999 PRECEDING AND CURRENT ROW)
)
QUALIFY row_number() OVER (PARTITION BY station, month ORDER BY rain_total DESC, hour_end_ms) = 1
"""

NETWORK_RAIN_OUTLIERS = f"""
WITH {_RAIN_DAYS_CTE}
SELECT *, median(rain_total) OVER network_day AS network_median, count(*) OVER network_day AS station_count
FROM days WINDOW network_day AS (PARTITION BY network, day)
QUALIFY station_count >= 3 AND network_median > 0 AND rain_total > 5 * network_median
"""

STUCK_GAUGE_RUNS = f"""
WITH {_RAIN_CTE},
wet AS (
    SELECT *, date - lag(date) OVER (PARTITION BY station, amount ORDER BY date) AS step FROM rain WHERE amount > 0
)
SELECT station, amount, min(date) AS start_ms, max(date) AS end_ms, count(*) AS readings
FROM (SELECT *, count(*) FILTER (step > 900000) OVER (PARTITION BY station, amount ORDER BY date) AS run FROM wet)
GROUP BY station, amount, run HAVING readings >= 6
"""

RAIN_LEVEL_MISMATCHES = f"""
WITH {CURRENT_ROWS_CTE},
levels AS (
    SELECT station, {DAY} AS day, first(value ORDER BY date) AS level
    FROM current_rows WHERE datatype = 'LEVEL' AND value BETWEEN 0 AND 99998 GROUP BY station, day
),
amounts AS (SELECT station, {DAY} AS day, value FROM current_rows WHERE datatype IN ('RAIN', 'SNOW')),
rises AS (
    SELECT today.station, today.day, tomorrow.level - today.level AS rise
    FROM levels today JOIN levels tomorrow ON tomorrow.station = today.station AND tomorrow.day = today.day + 1
)
SELECT station, day, rise, coalesce(sum(value) FILTER (value BETWEEN 0 AND 99998), 0)::BIGINT AS reported,
    {MISSING_COUNT} AS missing_readings, rise - reported AS unexplained
FROM rises LEFT JOIN amounts USING (station, day) WHERE rise >= 0
GROUP BY station, day, rise HAVING abs(unexplained) > 25
"""

STATION_PAIR_CORRELATION = f"""
WITH {_RAIN_DAYS_CTE}
SELECT a.station AS station_a, b.station AS station_b, count(*) AS shared_days,
    CASE WHEN min(a.rain_total) < max(a.rain_total) AND min(b.rain_total) < max(b.rain_total)
         THEN corr(a.rain_total, b.rain_total) END AS correlation
FROM days a JOIN days b USING (network, day) WHERE a.station < b.station
GROUP BY a.station, b.station HAVING shared_days >= 10
"""

CLIPPED_RAIN_LIMITS = f"""
WITH RECURSIVE {_RAIN_CTE},
wet AS MATERIALIZED (SELECT station, list(amount::HUGEINT) AS amounts FROM rain WHERE amount > 0 GROUP BY station),
passes AS (
    SELECT station, 0::BIGINT AS pass, amounts, len(amounts) AS original FROM wet
    UNION ALL
    SELECT station, pass + 1, remaining, original FROM (
        SELECT *, [x FOR x IN amounts IF (n * x - total) * (n * x - total) <= 9 * (n * squares - total * total)]
            AS remaining
        FROM (
            SELECT *, len(amounts) AS n, list_sum(amounts) AS total, list_sum([x * x FOR x IN amounts]) AS squares
            FROM passes
        )
    ) WHERE len(remaining) < n
)
SELECT station, pass AS rounds, len(amounts) AS kept, original - kept AS removed,
    list_min(amounts)::BIGINT AS min_kept, list_max(amounts)::BIGINT AS max_kept, list_avg(amounts) AS mean_kept
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY station)
"""
