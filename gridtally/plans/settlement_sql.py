"""DuckDB SQL equivalents of the settlement and report queries."""

from gridtally.plans.common_sql import (
    directional_cost,
    build_intervals_sql,
    deduplicate_log_sql,
)
from gridtally.plans.revisions_sql import MARKET_INTERVALS

_TSO_COST = directional_cost("tso_forecast_mw")

TSO_COST_BY_DAY = f"""
SELECT zone, technology, delivery_date, count(*) AS intervals, count({_TSO_COST}) AS intervals_priced,
    sum(tso_error_mw * interval_hours) AS imbalance_mwh, sum({_TSO_COST}) AS cost_eur
FROM ({MARKET_INTERVALS}) GROUP BY ALL
"""

_SETTLEMENT_SNAPSHOT = f"""
SELECT zone, technology, valid_time_utc, delivery_date, {_TSO_COST} AS cost,
    [tso_forecast_mw, actual_mw, price_day_ahead, price_long, price_short] AS inputs
"""

RESETTLEMENT_BY_DAY = f"""
SELECT zone, technology, delivery_date, count(*) FILTER (a.inputs IS DISTINCT FROM b.inputs) AS intervals_restated,
    sum(a.cost) AS first_cost_eur, sum(b.cost) AS current_cost_eur, sum(b.cost) - sum(a.cost) AS change_eur
FROM ({_SETTLEMENT_SNAPSHOT} FROM ({build_intervals_sql(deduplicate_log_sql("ASC"))})) a
JOIN ({_SETTLEMENT_SNAPSHOT} FROM ({MARKET_INTERVALS})) b USING (zone, technology, valid_time_utc, delivery_date)
GROUP BY ALL
"""


def _build_settlement_columns_sql(prefix: str, schedule_column: str) -> str:
    return f"""
    (actual_mw - {schedule_column}) * interval_hours AS {prefix}_imbalance_mwh,
    {prefix}_imbalance_mwh * if({prefix}_imbalance_mwh >= 0, price_long, price_short) AS {prefix}_settlement_eur,
    {directional_cost(schedule_column)} AS {prefix}_cost_eur
    """


SETTLEMENT_MART = f"""
SELECT zone, technology, valid_time_utc, delivery_date, interval_hours, actual_mw, tso_forecast_mw, candidate_mw,
    price_day_ahead, price_long, price_short, {_build_settlement_columns_sql("tso", "tso_forecast_mw")},
    {_build_settlement_columns_sql("candidate", "candidate_mw")}, tso_cost_eur - candidate_cost_eur AS savings_eur
FROM ({MARKET_INTERVALS}) LEFT JOIN (
    SELECT *, nominated_mw AS candidate_mw FROM nominations
    QUALIFY row_number() OVER (PARTITION BY zone, technology, valid_time_utc
        ORDER BY submitted_at_utc DESC, nominated_mw DESC NULLS LAST) = 1
) USING (zone, technology, valid_time_utc)
"""

SETTLEMENT_SUMMARY = f"""
SELECT *, savings_eur / greatest(intervals_scored / 96, 1) * 365 AS savings_eur_per_year,
    savings_eur > 0 AS candidate_beats_tso
FROM (
    SELECT zone, technology, count(*) AS intervals, count(tso_cost_eur) AS intervals_priced,
        count(savings_eur) AS intervals_scored, count(DISTINCT delivery_date) AS days,
        coalesce(sum(tso_cost_eur), 0) AS baseline_cost_eur,
        coalesce(sum(candidate_cost_eur), 0) AS candidate_cost_eur, coalesce(sum(savings_eur), 0) AS savings_eur
    FROM ({SETTLEMENT_MART}) GROUP BY ALL
)
"""

UNIT_SAVINGS = f"""
SELECT zone, technology, savings_eur, scored_hours, generated_mwh,
    CASE WHEN generated_mwh > 0 THEN savings_eur / generated_mwh END AS savings_per_mwh, installed_mw,
    CASE WHEN installed_mw > 0 THEN savings_eur / scored_hours * 8760 / installed_mw END AS savings_per_mw_year
FROM (
    SELECT zone, technology, sum(savings_eur) AS savings_eur, sum(interval_hours) AS scored_hours,
        sum(actual_mw * interval_hours) AS generated_mwh
    FROM ({SETTLEMENT_MART}) WHERE savings_eur IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT * FROM installed_capacity WHERE installed_mw IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone, technology ORDER BY valid_time_utc DESC) = 1
) USING (zone, technology)
"""

CAUSAL_BIAS_SHIFT = f"""
SELECT zone, technology, valid_time_utc, tso_forecast_mw, count(tso_error_mw) OVER past AS errors_used,
    avg(tso_error_mw) OVER past AS bias_mw, tso_forecast_mw + bias_mw AS shifted_mw
FROM ({MARKET_INTERVALS})
WINDOW past AS (PARTITION BY zone, technology ORDER BY valid_time_utc
    RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 2 HOUR PRECEDING)
"""

SCHEDULE_SCOREBOARD = f"""
WITH common AS (
    SELECT s.*, unnest(['tso', 'candidate', 'persistence', 'bias_shift', 'perfect', 'zero']) AS schedule,
        unnest([s.tso_forecast_mw, candidate_mw, earlier.actual_mw, shifted_mw, s.actual_mw, 0]) AS mw
    FROM ({SETTLEMENT_MART}) s
    JOIN ({CAUSAL_BIAS_SHIFT}) USING (zone, technology, valid_time_utc)
    JOIN ({MARKET_INTERVALS}) earlier ON earlier.zone = s.zone AND earlier.technology = s.technology
        AND earlier.valid_time_utc = s.valid_time_utc - INTERVAL 2 HOUR
    WHERE s.actual_mw + candidate_mw + earlier.actual_mw + shifted_mw
        + s.price_day_ahead + s.price_long + s.price_short IS NOT NULL
)
SELECT zone, technology, schedule, count(*) AS intervals, avg(abs(actual_mw - mw)) AS mae_mw,
    avg(actual_mw - mw) AS bias_mw, avg((actual_mw > mw)::INT) AS share_long,
    sum({directional_cost("mw")}) AS cost_eur, sum(tso_cost_eur) - cost_eur AS saved_eur,
    cost_eur / nullif(sum(tso_cost_eur), 0) AS cost_ratio
FROM common GROUP BY zone, technology, schedule
"""

REPORT_BUILD = f"""
SELECT zone, technology, valid_time_utc, delivery_date, strftime(delivery_date, '%Y-%m') AS month,
    hour(valid_time_utc)::INT AS hour_utc, interval_hours, actual_mw, tso_forecast_mw, candidate_mw,
    lag(actual_mw, 2) OVER (PARTITION BY zone, technology ORDER BY valid_time_utc) AS persistence_mw,
    price_day_ahead, price_long AS price_imbalance, price_day_ahead - price_long AS spread_eur_mwh
FROM ({SETTLEMENT_MART}) WHERE price_day_ahead + actual_mw + candidate_mw IS NOT NULL
"""

_REPORT_ROWS = f"""
SELECT *, (actual_mw - candidate_mw) * interval_hours * spread_eur_mwh AS model_cost
FROM ({REPORT_BUILD}) WHERE persistence_mw IS NOT NULL
"""

_BASELINE_COMPARISON = f"""
SELECT *, (actual_mw - base_mw) * interval_hours * spread_eur_mwh AS base_cost
FROM (
    SELECT *, unnest(['tso', 'pers']) AS baseline, unnest([tso_forecast_mw, persistence_mw]) AS base_mw
    FROM ({_REPORT_ROWS})
)
"""

COST_DECOMPOSITION = f"""
SELECT * EXCLUDE (cost_eur), total_hours * bias_mw * mean_spread AS bias_term_eur,
    cost_eur - bias_term_eur AS covariance_term_eur, cost_eur
FROM (
    SELECT zone, technology, schedule, sum(interval_hours) AS total_hours,
        sum((actual_mw - mw) * interval_hours) / total_hours AS bias_mw,
        sum(spread_eur_mwh * interval_hours) / total_hours AS mean_spread,
        sum((actual_mw - mw) * interval_hours * spread_eur_mwh) AS cost_eur
    FROM (
        SELECT *, unnest(['tso', 'persistence', 'candidate']) AS schedule,
            unnest([tso_forecast_mw, persistence_mw, candidate_mw]) AS mw
        FROM ({_REPORT_ROWS}) WHERE spread_eur_mwh IS NOT NULL
    ) GROUP BY zone, technology, schedule
)
"""

REPORT_COVERAGE = f"""
SELECT zone, technology, min(valid_time_utc)::DATE AS first_day, max(valid_time_utc)::DATE AS last_day,
    count(*) AS intervals, count(DISTINCT delivery_date) AS days, avg(spread_eur_mwh) AS mean_spread_eur_mwh
FROM ({_REPORT_ROWS}) GROUP BY ALL
"""

REPORT_KPI = f"""
SELECT zone, technology, baseline, count(*) AS intervals, sum(base_cost) - sum(model_cost) AS saved_eur,
    sum(model_cost) AS model_cost_eur, avg(abs(actual_mw - candidate_mw)) AS model_mae,
    avg(abs(actual_mw - base_mw)) AS base_mae, avg(actual_mw - candidate_mw) AS model_bias
FROM ({_BASELINE_COMPARISON}) GROUP BY ALL
"""

REPORT_DAILY_SAVINGS = f"""
SELECT zone, technology, baseline, delivery_date, sum(base_cost) / 1e3 AS baseline_k, sum(model_cost) / 1e3 AS model_k,
    sum(sum(base_cost - model_cost)) OVER (PARTITION BY zone, technology, baseline ORDER BY delivery_date)
        / 1e6 AS cumulative_saved_m
FROM ({_BASELINE_COMPARISON}) GROUP BY zone, technology, baseline, delivery_date
"""

REPORT_COST_BY_HOUR = f"""
SELECT zone, technology, hour_utc, sum(model_cost) / 1e3 AS model_k, avg(spread_eur_mwh) AS mean_spread,
    avg(abs(actual_mw - candidate_mw)) AS mae
FROM ({_REPORT_ROWS}) GROUP BY ALL
"""

REPORT_COST_BY_MONTH = f"""
SELECT zone, technology, baseline, month, sum(base_cost) / 1e3 AS baseline_k, sum(model_cost) / 1e3 AS model_k
FROM ({_BASELINE_COMPARISON}) GROUP BY ALL
"""

REPORT_WORST_INTERVALS = f"""
SELECT zone, technology,
    row_number() OVER (PARTITION BY zone, technology
        ORDER BY model_cost DESC NULLS LAST, valid_time_utc)::INT AS cost_rank,
    valid_time_utc, actual_mw, candidate_mw AS model_mw, actual_mw - candidate_mw AS error_mw,
    spread_eur_mwh AS spread, model_cost AS cost_eur
FROM ({_REPORT_ROWS}) QUALIFY cost_rank <= 20
"""
