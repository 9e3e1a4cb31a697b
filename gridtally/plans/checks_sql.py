"""DuckDB reference SQL for the data quality checks."""

from gridtally.plans.common_sql import format_each, day_ahead_deadline_sql, hours
from gridtally.plans.marts_sql import FORECAST_ERROR_MART
from gridtally.plans.revisions_sql import MARKET_INTERVALS
from gridtally.plans.settlement_sql import SCHEDULE_SCOREBOARD

CHECK_LEAKAGE = f"""
WITH issues AS (
    SELECT *, unnest([{format_each("'{0}'")}]) AS name, unnest([{format_each("{0}_issued")}]) AS issued FROM ({FORECAST_ERROR_MART})
), judged AS (
    SELECT *, unnest(['intraday', 'day_ahead']) AS horizon,
        unnest([gate_closure_utc, {day_ahead_deadline_sql("delivery_date")}]) AS deadline
    FROM issues
)
SELECT zone, technology, horizon, count(issued) AS values_checked,
    count(*) FILTER (issued > deadline) AS leaking_values,
    count(DISTINCT name) FILTER (issued > deadline) AS leaking_columns,
    min({hours("issued", "deadline")}) * 60 AS min_headroom_minutes, leaking_values = 0 AS passed
FROM judged GROUP BY zone, technology, horizon
"""

CHECK_DAY_LENGTH = f"""
SELECT zone, technology, count(*) AS days_checked, count(*) FILTER (good) AS days_ok,
    coalesce(array_to_string((list(delivery_date ORDER BY delivery_date) FILTER (NOT good))[:10], ','), '') AS bad_days,
    bool_and(good) AS passed
FROM (
    SELECT zone, technology, delivery_date,
        date_diff('hour', min(valid_time_utc), max(valid_time_utc)) BETWEEN 22 AND 24 AS good
    FROM ({MARKET_INTERVALS}) GROUP BY ALL
) GROUP BY ALL
"""

CHECK_UNIQUE_INTERVALS = f"""
SELECT zone, technology, count(*) AS intervals, count(*) - count(DISTINCT valid_time_utc) AS duplicates,
    duplicates = 0 AS passed
FROM ({FORECAST_ERROR_MART}) GROUP BY zone, technology
"""

CHECK_COMPARABLE = f"""
SELECT zone, technology, count(actual_mw) AS intervals,
    avg(tso_forecast_mw) FILTER (actual_mw IS NOT NULL) AS mean_forecast_mw, avg(actual_mw) AS mean_actual_mw,
    mean_actual_mw / nullif(mean_forecast_mw, 0) AS ratio,
    nullif(corr(tso_forecast_mw, actual_mw), 'NaN'::DOUBLE) AS correlation,
    coalesce(ratio BETWEEN 0.7 AND 1.4 AND correlation >= 0.85, false) AS passed
FROM ({MARKET_INTERVALS}) GROUP BY zone, technology
"""

CHECK_PRICING_REGIME = f"""
SELECT zone, technology, count(price_long + price_short) AS intervals,
    count(*) FILTER (price_long <> price_short) AS intervals_differing,
    intervals_differing / nullif(intervals, 0) AS share_dual,
    CASE WHEN share_dual > 0.01 THEN 'dual' WHEN intervals > 0 THEN 'single' END AS regime, true AS passed
FROM ({MARKET_INTERVALS}) GROUP BY zone, technology
"""

CHECK_WELL_POSED = f"""
SELECT zone, technology, count(actual_mw * rate) AS intervals, sum(tso_error_mw * rate) AS tso_cost_eur,
    sum(actual_mw * rate) AS zero_cost_eur, intervals = 0 OR (tso_cost_eur >= 0 AND zero_cost_eur >= 0) AS passed
FROM (SELECT *, interval_hours * (price_day_ahead - price_long) AS rate FROM ({MARKET_INTERVALS}))
GROUP BY zone, technology
"""

_SITE_DISTANCES = """
SELECT zone, site, round(sqrt((lat - centroid_lat) ^ 2 + (lon - centroid_lon) ^ 2), 2) AS distance_deg
FROM weather_sites LEFT JOIN bidding_zones USING (zone)
"""

STRAY_SITES = f"SELECT * FROM ({_SITE_DISTANCES}) WHERE distance_deg > 6"

CHECK_SITES_IN_ZONE = f"""
SELECT zone, count(*) AS sites, count(*) FILTER (distance_deg > 6) AS stray_sites,
    max(distance_deg) AS max_distance_deg, stray_sites = 0 AS passed
FROM ({_SITE_DISTANCES}) GROUP BY zone
"""

CHECK_NO_TRIVIAL_WINNER = f"""
WITH board AS MATERIALIZED ({SCHEDULE_SCOREBOARD})
SELECT zone, technology, z.cost_eur AS zero_cost_eur, max(r.cost_eur) AS worst_real_cost_eur,
    first(r.schedule ORDER BY r.cost_eur DESC, r.schedule) AS worst_schedule,
    count(*) FILTER (r.cost_eur >= z.cost_eur) AS schedules_beaten, schedules_beaten = 0 AS passed
FROM board r JOIN board z USING (zone, technology)
WHERE z.schedule = 'zero' AND r.schedule NOT IN ('zero', 'perfect')
GROUP BY zone, technology, z.cost_eur
"""

CHECK_SUITE = f"""
WITH series AS MATERIALIZED ({CHECK_UNIQUE_INTERVALS}), verdicts AS (
    SELECT zone, technology, 'leakage' AS check_name, passed, min_headroom_minutes AS metric
    FROM ({CHECK_LEAKAGE}) WHERE horizon = 'intraday'
    UNION ALL SELECT zone, technology, 'day_length', passed, days_ok FROM ({CHECK_DAY_LENGTH})
    UNION ALL SELECT zone, technology, 'comparable', passed, ratio FROM ({CHECK_COMPARABLE})
    UNION ALL SELECT zone, technology, 'pricing_regime', passed, share_dual FROM ({CHECK_PRICING_REGIME})
    UNION ALL SELECT zone, technology, 'well_posed', passed, zero_cost_eur FROM ({CHECK_WELL_POSED})
    UNION ALL SELECT zone, technology, 'unique_intervals', passed, duplicates FROM series
    UNION ALL SELECT zone, technology, 'sites_in_zone', coalesce(z.passed, true), max_distance_deg
    FROM series LEFT JOIN ({CHECK_SITES_IN_ZONE}) z USING (zone)
)
SELECT zone, technology, check_name, passed,
    CASE WHEN check_name IN ('day_length', 'pricing_regime') THEN 'WARN'
        WHEN check_name IN ('well_posed', 'sites_in_zone') AND metric IS NULL THEN 'WARN' ELSE 'ERROR' END AS severity,
    check_name IN ('leakage', 'comparable', 'well_posed', 'sites_in_zone') AS blocking, metric,
    bool_or(blocking AND NOT passed) OVER (PARTITION BY zone, technology) AS series_blocked
FROM verdicts SEMI JOIN series USING (zone, technology)
"""
