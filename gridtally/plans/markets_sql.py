"""DuckDB SQL equivalents of the market queries. The two approximate-quantile queries have no exact equivalent."""

from gridtally.plans.checks_sql import (
    CHECK_COMPARABLE,
    CHECK_PRICING_REGIME,
    CHECK_WELL_POSED,
)
from gridtally.plans.common_sql import local_to_utc, local, with_table_filters, number
from gridtally.plans.revisions_sql import LATEST_REVISION

PRICE_PIVOT = f"""
SELECT zone, valid_time_utc, max(value) FILTER (dataset = 'day_ahead_price') AS price_day_ahead,
    max(value) FILTER (dataset = 'imbalance_price' AND variable = 'Long') AS price_long,
    max(value) FILTER (dataset = 'imbalance_price' AND variable = 'Short') AS price_short
FROM ({LATEST_REVISION}) GROUP BY ALL HAVING coalesce(price_day_ahead, price_long, price_short) IS NOT NULL
"""

_PRICES = f"""
SELECT zone, valid_time_utc, price_day_ahead AS price, price_long AS long, price_short AS short
FROM ({PRICE_PIVOT}) WHERE price_day_ahead IS NOT NULL
"""

_ASYMMETRY_AGGREGATES = """
count(price) AS intervals, avg(greatest(price - long, 0)) FILTER (price IS NOT NULL) AS c_long,
avg(greatest(short - price, 0)) FILTER (price IS NOT NULL) AS c_short, c_long / nullif(c_long + c_short, 0) AS tau,
greatest(c_long, c_short) / greatest(least(c_long, c_short), 1e-9) AS asymmetry,
CASE WHEN tau < 0.42 THEN 'SHORT punished' WHEN tau > 0.58 THEN 'LONG punished'
    WHEN tau IS NOT NULL THEN 'symmetric' END AS verdict
"""

MARKET_SCAN = f"""
SELECT zone, {_ASYMMETRY_AGGREGATES}
FROM (SELECT DISTINCT zone FROM market_log)
LEFT JOIN (SELECT * FROM ({_PRICES}) WHERE long + short IS NOT NULL) USING (zone)
GROUP BY zone
"""

MONTHLY_TAU = f"""
SELECT zone, strftime({local("valid_time_utc")}, '%Y-%m') AS month, {_ASYMMETRY_AGGREGATES}
FROM ({_PRICES}) WHERE long + short IS NOT NULL GROUP BY 1, 2
"""

TARGET_SCREENING = f"""
SELECT zone, technology,
    CASE WHEN NOT fleet.passed THEN 'not_comparable' WHEN cost.intervals = 0 THEN 'unpriced'
        WHEN NOT cost.passed THEN 'degenerate' WHEN zero_cost_eur <= tso_cost_eur THEN 'zero_wins'
        ELSE 'suitable' END AS status,
    mean_actual_mw, ratio, correlation, tso_cost_eur, zero_cost_eur, regime, tau, min_monthly_tau, max_monthly_tau
FROM ({CHECK_COMPARABLE}) fleet
JOIN ({CHECK_WELL_POSED}) cost USING (zone, technology)
JOIN ({CHECK_PRICING_REGIME}) USING (zone, technology)
LEFT JOIN ({MARKET_SCAN}) USING (zone)
LEFT JOIN (SELECT zone, min(tau) AS min_monthly_tau, max(tau) AS max_monthly_tau FROM ({MONTHLY_TAU}) GROUP BY zone)
    USING (zone)
"""

SPREAD_PROFILE = f"""
SELECT zone, count(*) AS intervals, avg(price - long) AS mean_spread_eur_mwh,
    avg((long > price)::INT) AS share_above_day_ahead
FROM ({_PRICES}) WHERE long IS NOT NULL GROUP BY zone
"""

PRICE_SUMMARY = f"""
SELECT zone, count(*) AS intervals, avg(price) AS mean_price, avg((price < 0)::INT) AS share_negative,
    min(price) AS min_price, first(valid_time_utc ORDER BY price, valid_time_utc) AS min_time_utc,
    max(price) AS max_price, first(valid_time_utc ORDER BY price DESC, valid_time_utc) AS max_time_utc
FROM ({_PRICES}) GROUP BY zone
"""

HOURLY_PRICE_PROFILE = f"""
SELECT zone, hour({local("valid_time_utc")})::INT AS local_hour, count(*) AS intervals,
    quantile_cont(price, 0.25) AS q25, quantile_cont(price, 0.5) AS q50, quantile_cont(price, 0.75) AS q75
FROM ({_PRICES}) GROUP BY ALL
"""

IMBALANCE_PRICE_RANGE = f"""
WITH ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY zone ORDER BY variable) AS place
    FROM ({LATEST_REVISION}) WHERE dataset = 'imbalance_price'
), imbalance AS (
    SELECT zone AS source_zone, max(place) AS series, min(value) AS imbalance_min, max(value) AS imbalance_max
    FROM ranked WHERE place <= 3 GROUP BY ALL
), day_ahead AS (
    SELECT zone AS source_zone, min(price) AS day_ahead_min, max(price) AS day_ahead_max FROM ({_PRICES}) GROUP BY ALL
), publishing AS (
    SELECT * FROM bidding_zones WHERE zone IN (SELECT source_zone FROM imbalance)
), sources AS (
    SELECT zone, coalesce(
        (SELECT p.zone FROM publishing p ORDER BY p.zone <> z.zone, p.list_rank, p.zone LIMIT 1), zone) AS source_zone
    FROM bidding_zones z
)
SELECT zone, source_zone, coalesce(series, 0) AS price_series,
    imbalance_min, imbalance_max, day_ahead_min, day_ahead_max
FROM sources LEFT JOIN imbalance USING (source_zone) LEFT JOIN day_ahead USING (source_zone)
"""

COVERAGE_MATRIX = """
WITH landed AS (
    SELECT zone, dataset FROM market_log
    UNION SELECT zone, 'weather' FROM weather_log
    UNION SELECT zone, 'actual_load' FROM load_readings WHERE actual_load IS NOT NULL
    UNION SELECT zone, 'forecast_load' FROM load_readings WHERE forecast_load IS NOT NULL
    UNION SELECT zone, 'border_flows' FROM border_flows WHERE mw IS NOT NULL
    UNION SELECT zone, 'installed_capacity' FROM installed_capacity WHERE installed_mw IS NOT NULL
    UNION SELECT zone, 'outage_notices' FROM outage_notices
), cells AS (
    SELECT zone, unnest(['day_ahead_forecast', 'actual_generation', 'imbalance_price', 'day_ahead_price', 'weather',
        'actual_load', 'forecast_load', 'border_flows', 'installed_capacity', 'outage_notices']) AS dataset
    FROM bidding_zones
), judged AS (
    SELECT *, CASE WHEN EXISTS (FROM landed l WHERE l.zone = c.zone AND l.dataset = c.dataset) THEN 'ok'
        WHEN EXISTS (FROM market_responses r
            WHERE r.zone = c.zone AND r.dataset = c.dataset AND error_text IS NOT NULL) THEN 'error'
        ELSE 'empty' END AS status
    FROM cells c
)
SELECT *, (10 * count(*) FILTER (status = 'ok') OVER (PARTITION BY zone))::INT AS zone_ok_pct FROM judged
"""

LOAD_FORECAST_ERROR = """
SELECT zone, count(*) AS intervals, 100 * avg(abs(actual_load - forecast_load) / nullif(actual_load, 0)) AS mape_pct,
    avg(actual_load - forecast_load) / 1000 AS bias_gw
FROM (SELECT DISTINCT * FROM load_readings WHERE actual_load + forecast_load IS NOT NULL) GROUP BY zone
"""

_GENERATION_GRID = f"""
WITH output AS MATERIALIZED (
    SELECT zone, variable AS technology, valid_time_utc, value FROM ({LATEST_REVISION})
    WHERE dataset = 'actual_generation'
)
SELECT zone, technology, valid_time_utc, coalesce(value, 0) AS mw
FROM (SELECT DISTINCT zone, technology FROM output)
JOIN (SELECT DISTINCT zone, valid_time_utc FROM output) USING (zone)
LEFT JOIN output USING (zone, technology, valid_time_utc)
"""

_RENEWABLE_FILTER = "technology IN ('Solar', 'Wind Onshore', 'Wind Offshore')"

RESIDUAL_LOAD = f"""
SELECT zone, valid_time_utc, actual_load AS load_mw, renewable_mw, (actual_load - renewable_mw) / 1000 AS residual_gw,
    price, hour({local("valid_time_utc")})::INT AS local_hour
FROM (SELECT DISTINCT * FROM load_readings WHERE actual_load IS NOT NULL)
JOIN ({_PRICES}) USING (zone, valid_time_utc)
JOIN (SELECT zone, valid_time_utc, sum(if({_RENEWABLE_FILTER}, mw, 0)) AS renewable_mw FROM ({_GENERATION_GRID}) GROUP BY ALL)
    USING (zone, valid_time_utc)
"""

RESIDUAL_PRICE_CORR = f"""
SELECT zone, count(*) AS aligned_intervals, nullif(corr(price, residual_gw), 'NaN'::DOUBLE) AS residual_price_corr
FROM ({RESIDUAL_LOAD}) GROUP BY zone
"""

MERIT_ORDER_CURVE = f"""
SELECT zone,
    (1 + len([edge FOR edge IN range(1, 12) IF residual_gw > low + (high - low) * edge / 12 + 1e-9]))::INT AS bin_no,
    count(*) AS intervals, median(residual_gw) AS median_residual_gw, median(price) AS median_price
FROM (
    SELECT *, min(residual_gw) OVER (PARTITION BY zone) AS low, max(residual_gw) OVER (PARTITION BY zone) AS high
    FROM ({RESIDUAL_LOAD})
) GROUP BY 1, 2
"""

TECHNOLOGY_FORECAST_ERROR = f"""
SELECT g.zone, technology, count(*) AS intervals,
    avg(abs(mw - value)) / 1000 AS mae_gw, avg(mw - value) / 1000 AS bias_gw
FROM ({_GENERATION_GRID}) g JOIN ({LATEST_REVISION}) f
    ON f.zone = g.zone AND f.variable = g.technology AND f.valid_time_utc = g.valid_time_utc
WHERE dataset = 'day_ahead_forecast' AND {_RENEWABLE_FILTER}
GROUP BY ALL
"""

GENERATION_MEANS = f"""
SELECT *, row_number() OVER (PARTITION BY zone ORDER BY mean_gw DESC, technology)::INT AS output_rank,
    sum(mean_gw) OVER (PARTITION BY zone) AS mean_total_gw
FROM (SELECT zone, technology, count(*) AS intervals, favg(mw) / 1000 AS mean_gw FROM ({_GENERATION_GRID}) GROUP BY ALL)
"""

GENERATION_MIX = f"""
SELECT zone, valid_time_utc, if(output_rank <= 7, technology, 'Other') AS category, sum(mw) AS mw
FROM ({_GENERATION_GRID}) JOIN ({GENERATION_MEANS}) USING (zone, technology) GROUP BY ALL
"""

CAPACITY_FACTOR = f"""
SELECT zone, technology, installed_mw / 1000 AS installed_gw, mean_gw AS mean_output_gw,
    mean_gw / installed_gw AS capacity_factor
FROM ({GENERATION_MEANS}) JOIN (
    SELECT * FROM installed_capacity QUALIFY valid_time_utc = min(valid_time_utc) OVER (PARTITION BY zone)
) USING (zone, technology)
WHERE installed_mw > 200
"""

_SIGNED_FLOWS = """
SELECT DISTINCT *, CASE WHEN border = 'sum' OR mw IS NULL THEN 0 WHEN direction = 'export' THEN mw ELSE -mw END AS net
FROM border_flows
"""

NET_FLOWS = f"""
SELECT zone, border, valid_time_utc, sum(net) AS net_mw FROM ({_SIGNED_FLOWS}) WHERE border <> 'sum' GROUP BY ALL
"""

BORDER_FLOW_MEANS = f"""
SELECT zone, border, intervals, fsum(net) / intervals / 1000 AS mean_net_export_gw,
    row_number() OVER (PARTITION BY zone ORDER BY mean_net_export_gw, border)::INT AS flow_rank
FROM ({_SIGNED_FLOWS})
JOIN (SELECT zone, count(DISTINCT valid_time_utc) AS intervals FROM border_flows GROUP BY zone) USING (zone)
WHERE border <> 'sum' GROUP BY zone, border, intervals
"""

NET_POSITION = f"""
SELECT *, count(*) FILTER (flipped) OVER (PARTITION BY zone ORDER BY valid_time_utc) AS flips_so_far
FROM (
    SELECT *,
        coalesce(sign(net_gw) <> sign(lag(net_gw) OVER (PARTITION BY zone ORDER BY valid_time_utc)), false) AS flipped
    FROM (
        SELECT zone, valid_time_utc, if(abs(sum(net)) < 1e-9, 0, sum(net) / 1000) AS net_gw
        FROM ({_SIGNED_FLOWS}) GROUP BY ALL
    )
)
"""

OUTAGE_NORMALISE = f"""
SELECT *, CASE businesstype WHEN 'A53' THEN 'Planned maintenance' WHEN 'A54' THEN 'Unplanned outage'
        ELSE coalesce(businesstype, 'Unspecified') END AS kind,
    {number("nominal_power")} - {number("avail_qty")} AS lost_mw
FROM outage_notices
"""

OUTAGE_BY_TYPE = f"""
WITH usable AS (SELECT * FROM ({OUTAGE_NORMALISE}) WHERE lost_mw IS NOT NULL AND plant_type IS NOT NULL)
SELECT zone, plant_type, kind, count(notice_id) AS notices, coalesce(sum(lost_mw), 0) / 1000 AS lost_gw,
    sum(lost_gw) OVER (PARTITION BY zone, plant_type) AS plant_total_gw
FROM (SELECT DISTINCT zone, plant_type FROM usable)
JOIN (SELECT DISTINCT zone, kind FROM usable) USING (zone)
LEFT JOIN usable USING (zone, plant_type, kind)
GROUP BY zone, plant_type, kind
"""

OUTAGE_TIMELINE = f"""
WITH usable AS MATERIALIZED (
    SELECT * FROM ({OUTAGE_NORMALISE})
    WHERE lost_mw IS NOT NULL AND plant_type IS NOT NULL AND (end_utc IS NULL OR end_utc > start_utc)
), pieces AS (
    SELECT zone, plant_type, cut AS from_utc, lead(cut) OVER (PARTITION BY zone, plant_type ORDER BY cut) AS to_utc
    FROM (SELECT DISTINCT zone, plant_type, unnest([start_utc, end_utc]) AS cut FROM usable) WHERE cut IS NOT NULL
), per_unit AS (
    SELECT zone, plant_type, from_utc, to_utc, count(*) AS active, max(lost_mw) AS largest, sum(lost_mw) AS total
    FROM pieces JOIN usable USING (zone, plant_type)
    WHERE start_utc <= from_utc AND (end_utc IS NULL OR from_utc < end_utc)
    GROUP BY zone, plant_type, from_utc, to_utc, production_resource_name,
        CASE WHEN production_resource_name IS NULL THEN notice_id END
)
SELECT zone, plant_type, from_utc, to_utc, sum(active)::BIGINT AS notices, count(*) AS units,
    sum(largest) AS lost_mw, sum(total) AS notice_sum_mw
FROM per_unit GROUP BY ALL
"""

LARGEST_OUTAGES = f"""
SELECT zone, row_number() OVER (PARTITION BY zone ORDER BY lost_mw DESC NULLS LAST, notice_id)::INT AS outage_rank,
    notice_id, start_utc, end_utc, plant_type, production_resource_name, kind, lost_mw
FROM ({OUTAGE_NORMALISE}) QUALIFY outage_rank <= 12
"""

MARKET_OVERVIEW = f"""
SELECT zone, zone_ok_pct AS coverage_pct, mean_price, mape_pct AS load_mape_pct, mean_total_gw,
    coalesce(flips, 0) AS sign_flips, coalesce(notice_count, 0) AS notices,
    coalesce(aligned_intervals, 0) AS aligned_intervals, residual_price_corr
FROM (SELECT DISTINCT zone, zone_ok_pct FROM ({COVERAGE_MATRIX}))
LEFT JOIN ({PRICE_SUMMARY}) USING (zone)
LEFT JOIN ({LOAD_FORECAST_ERROR}) USING (zone)
LEFT JOIN (SELECT * FROM ({GENERATION_MEANS}) WHERE output_rank = 1) USING (zone)
LEFT JOIN (SELECT zone, max(flips_so_far) AS flips FROM ({NET_POSITION}) GROUP BY zone) USING (zone)
LEFT JOIN (SELECT zone, count(*) AS notice_count FROM outage_notices GROUP BY zone) USING (zone)
LEFT JOIN ({RESIDUAL_PRICE_CORR}) USING (zone)
"""

_WEEK_START = local_to_utc("DATE '2025-04-07'")
_WEEK_END = local_to_utc("DATE '2025-04-14'")
_WEEK_FILTER = f"valid_time_utc >= {_WEEK_START} AND valid_time_utc < {_WEEK_END}"
MARKET_WINDOW_REVIEW = with_table_filters(
    MARKET_OVERVIEW,
    market_log=_WEEK_FILTER,
    weather_log=_WEEK_FILTER,
    load_readings=_WEEK_FILTER,
    border_flows=_WEEK_FILTER,
    market_responses="first_day <= DATE '2025-04-13' AND last_day >= DATE '2025-04-07'",
    outage_notices=f"start_utc < {_WEEK_END} AND (end_utc IS NULL OR end_utc > {_WEEK_START})",
    installed_capacity=f"year({local('valid_time_utc')}) = 2025",
)
