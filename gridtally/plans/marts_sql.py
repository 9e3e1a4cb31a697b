"""DuckDB SQL equivalents of the weather, mart and feature queries."""

from gridtally.plans.common_sql import (
    directional_cost,
    format_each,
    day_ahead_deadline_sql,
    hours,
    local,
    with_table_filters,
)
from gridtally.plans.revisions_sql import MARKET_INTERVALS

_SITE_INDEXES = range(5)
_LAG_HOURS = (2, 3, 4, 6, 12, 24)
_SHAPE_INPUT_COLUMNS = ("wind_speed_100m_v", "power_fraction", "tso_forecast_mw")
_WEATHER_COLUMNS = f"{format_each('{0}_v, {0}_model_sd')}, {format_each('ws_site_{0}', _SITE_INDEXES)}, ws_site_sd"
_PHYSICS_COLUMNS = f"power_fraction, {format_each('pf_site_{0}', _SITE_INDEXES)}"
_SHAPE_COLUMNS = format_each(
    "{0}_tm3, {0}_tm1, {0}_tp1, {0}_tp3, {0}_roll3, {0}_delta", _SHAPE_INPUT_COLUMNS
)
_OUTTURN_COLUMNS = (
    format_each("actual_lag{0}h, tso_error_lag{0}h", _LAG_HOURS) + ", persistence_gap"
)


def _build_consensus_sql(weather_source: str) -> str:
    return f"""
    SELECT zone, valid_time_utc, variable, count(fleet) AS models, avg(fleet) AS mean_value,
        stddev_samp(fleet) AS model_sd, max(issued) AS issued_utc
    FROM (
        SELECT zone, valid_time_utc, variable, model, sum(value * weight) / nullif(sum(weight), 0) AS fleet,
            max(issue_time_utc) AS issued
        FROM {weather_source} GROUP BY ALL
    ) GROUP BY ALL
    """


def _build_site_profile_sql(weather_source: str) -> str:
    return f"""
    SELECT zone, valid_time_utc, count(*) AS sites,
        {format_each("max(speed) FILTER (site_index = {0}) AS ws_site_{0}", _SITE_INDEXES)}, stddev_samp(speed) AS ws_site_sd
    FROM (
        SELECT zone, valid_time_utc, site, avg(value) AS speed FROM {weather_source}
        WHERE variable = 'wind_speed_100m' GROUP BY ALL
    ) LEFT JOIN weather_sites USING (zone, site)
    GROUP BY ALL
    """


def _build_mart_sql(weather_source: str, deadline_expr: str) -> str:
    pivot_template = (
        "max(mean_value) FILTER (variable = '{0}') AS {0}_v, max(model_sd) FILTER (variable = '{0}') AS {0}_model_sd, "
        "max(issued_utc) FILTER (variable = '{0}') AS {0}_issued"
    )
    return f"""
    SELECT i.zone, technology, i.valid_time_utc, delivery_date, {deadline_expr} AS gate_closure_utc,
        tso_forecast_mw, actual_mw, tso_error_mw, price_day_ahead, price_long, price_short,
        {_WEATHER_COLUMNS}, {format_each("{0}_issued")}, 2 AS weather_lead_days
    FROM ({MARKET_INTERVALS}) i
    LEFT JOIN (SELECT zone, valid_time_utc, {format_each(pivot_template)} FROM ({_build_consensus_sql(weather_source)}) GROUP BY ALL) c
        ON c.zone = i.zone AND c.valid_time_utc = date_trunc('hour', i.valid_time_utc)
    LEFT JOIN ({_build_site_profile_sql(weather_source)}) p
        ON p.zone = i.zone AND p.valid_time_utc = date_trunc('hour', i.valid_time_utc)
    WHERE i.zone IN (SELECT zone FROM weather_log)
        AND i.zone IN (SELECT zone FROM market_log WHERE dataset = 'actual_generation')
    """


def _build_physics_features_sql(mart_sql: str) -> str:
    power_curve_template = "CASE WHEN {0} < 3 OR {0} >= 25 THEN 0 WHEN {0} >= 12.5 THEN 1 ELSE ({0} ^ 3 - 27) / (12.5 ^ 3 - 27) END"
    hour_angle_expr = (
        "2 * pi() * (hour(valid_time_utc) + minute(valid_time_utc) / 60) / 24"
    )
    return f"""
    SELECT *, {power_curve_template.format("wind_speed_100m_v")} AS power_fraction,
        {format_each(power_curve_template.format("ws_site_{0}") + " AS pf_site_{0}", _SITE_INDEXES)},
        sin({hour_angle_expr}) AS hour_sin, cos({hour_angle_expr}) AS hour_cos, month(valid_time_utc)::INT AS month
    FROM ({mart_sql})
    """


def _build_shape_features_sql(mart_sql: str, lead_template: str) -> str:
    shape_template = (
        "lag({0}, 3) OVER series AS {0}_tm3, lag({0}, 1) OVER series AS {0}_tm1, "
        f"{lead_template.format('{0}', 1)} AS {{0}}_tp1, {lead_template.format('{0}', 3)} AS {{0}}_tp3, "
        "list_avg([{0}_tm1, {0}, {0}_tp1]) AS {0}_roll3, {0} - {0}_tm1 AS {0}_delta"
    )
    return f"""
    SELECT *, {format_each(shape_template, _SHAPE_INPUT_COLUMNS)} FROM ({_build_physics_features_sql(mart_sql)})
    WINDOW series AS (PARTITION BY zone, technology ORDER BY valid_time_utc),
        same_day AS (PARTITION BY zone, technology, delivery_date ORDER BY valid_time_utc)
    """


def _build_feature_matrix_sql(from_clause: str, horizon_columns: str) -> str:
    feature_columns = f"{_WEATHER_COLUMNS}, {_PHYSICS_COLUMNS}, {horizon_columns}, hour_sin, hour_cos, month, tso_forecast_mw"
    return f"""
    SELECT zone, technology, valid_time_utc, delivery_date, actual_mw,
        {feature_columns.replace(",", " +")} IS NOT NULL AS complete, {feature_columns}
    FROM {from_clause}
    """


WEATHER_FRESHEST_LEGAL = f"""
SELECT zone, site, model, variable, valid_time_utc, value, lead_days, issue_time_utc, retrieved_at_utc,
    {day_ahead_deadline_sql(local("valid_time_utc") + "::DATE")} AS gate_closure_utc,
    {hours("issue_time_utc", "gate_closure_utc")} AS headroom_hours
FROM weather_log WHERE issue_time_utc <= gate_closure_utc
QUALIFY row_number() OVER (
    PARTITION BY zone, site, model, variable, valid_time_utc ORDER BY lead_days, retrieved_at_utc DESC) = 1
"""

WEATHER_CONSENSUS = _build_consensus_sql("weather_log")

WEATHER_SITE_PROFILE = _build_site_profile_sql("weather_log")

FORECAST_ERROR_MART = _build_mart_sql(
    "weather_log", "i.valid_time_utc - INTERVAL 1 HOUR"
)

_AS_OF_FILTER = "retrieved_at_utc <= TIMESTAMP '2025-03-01 12:00:00'"
FORECAST_ERROR_MART_AS_OF = with_table_filters(
    FORECAST_ERROR_MART, market_log=_AS_OF_FILTER, weather_log=_AS_OF_FILTER
)

FORECAST_ERROR_MART_DAY_AHEAD = _build_mart_sql(
    f"(SELECT * FROM weather_log WHERE issue_time_utc <= {day_ahead_deadline_sql('delivery_date')})",
    day_ahead_deadline_sql("delivery_date"),
)

ZONE_INPUTS = """
SELECT zone, forecast_days, outturn_days, coalesce(days, 0) AS weather_days,
    outturn_days = 0 OR weather_days = 0 AS refused
FROM (
    SELECT zone, count(DISTINCT delivery_date) FILTER (dataset = 'day_ahead_forecast') AS forecast_days,
        count(DISTINCT delivery_date) FILTER (dataset = 'actual_generation') AS outturn_days
    FROM market_log GROUP BY zone
) LEFT JOIN (SELECT zone, count(DISTINCT delivery_date) AS days FROM weather_log GROUP BY zone) USING (zone)
WHERE forecast_days > 0
"""

MART_SUMMARY = f"""
SELECT zone, technology, count(*) AS intervals, min(valid_time_utc) AS first_time_utc,
    max(valid_time_utc) AS last_time_utc, count(actual_mw) AS intervals_with_actual,
    count(wind_speed_100m_v) AS intervals_with_weather, avg(wind_speed_100m_model_sd) AS mean_model_sd,
    avg(ws_site_sd) AS mean_site_sd
FROM ({FORECAST_ERROR_MART}) GROUP BY ALL
"""

PHYSICS_CALENDAR_FEATURES = f"""
SELECT zone, technology, valid_time_utc, {_PHYSICS_COLUMNS}, hour_sin, hour_cos, month
FROM ({_build_physics_features_sql(FORECAST_ERROR_MART)})
"""

_INTRADAY_SHAPE_FEATURES = _build_shape_features_sql(
    FORECAST_ERROR_MART, "lead({0}, {1}) OVER series"
)
_DAY_AHEAD_SHAPE_FEATURES = _build_shape_features_sql(
    FORECAST_ERROR_MART_DAY_AHEAD,
    "last_value({0}) OVER (same_day ROWS BETWEEN CURRENT ROW AND {1} FOLLOWING)",
)

SHAPE_FEATURES = f"SELECT zone, technology, valid_time_utc, {_SHAPE_COLUMNS} FROM ({_INTRADAY_SHAPE_FEATURES})"

_LAG_JOINS = " ".join(
    f"LEFT JOIN intervals h{lag} ON h{lag}.zone = i.zone AND h{lag}.technology = i.technology "
    f"AND h{lag}.valid_time_utc = i.valid_time_utc - INTERVAL {lag} HOUR"
    for lag in _LAG_HOURS
)

OUTTURN_FEATURES = f"""
WITH intervals AS MATERIALIZED ({MARKET_INTERVALS})
SELECT i.zone, i.technology, i.valid_time_utc,
    {format_each("h{0}.actual_mw AS actual_lag{0}h, h{0}.tso_error_mw AS tso_error_lag{0}h", _LAG_HOURS)},
    h2.actual_mw - i.tso_forecast_mw AS persistence_gap
FROM intervals i {_LAG_JOINS}
"""

FEATURE_MATRIX = _build_feature_matrix_sql(
    f"({_INTRADAY_SHAPE_FEATURES}) JOIN ({OUTTURN_FEATURES}) USING (zone, technology, valid_time_utc)",
    f"{_SHAPE_COLUMNS}, {_OUTTURN_COLUMNS}",
)

FEATURE_MATRIX_DAY_AHEAD = _build_feature_matrix_sql(
    f"({_DAY_AHEAD_SHAPE_FEATURES})", _SHAPE_COLUMNS
)

FORECAST_ERROR_DRIVERS = f"""
WITH observed AS MATERIALIZED (
    SELECT zone, technology, tso_error_mw AS error, {directional_cost("tso_forecast_mw")} AS cost,
        unnest(['ramp', 'model_spread', 'recent_error', 'price_spread', 'error_size']) AS driver,
        unnest([abs(power_fraction_delta), wind_speed_100m_model_sd, tso_error_lag2h,
            abs(price_day_ahead - price_long), abs(tso_error_mw)]) AS value
    FROM ({_INTRADAY_SHAPE_FEATURES}) JOIN ({OUTTURN_FEATURES}) USING (zone, technology, valid_time_utc)
    JOIN (SELECT zone, technology, valid_time_utc, interval_hours FROM ({MARKET_INTERVALS}))
        USING (zone, technology, valid_time_utc)
    WHERE actual_mw IS NOT NULL
), banded AS (
    SELECT *, 1 + len([edge FOR edge IN edges IF value - edge > 1e-9])::INT AS band FROM observed
    JOIN (
        SELECT zone, technology, driver, quantile_cont(value, [0.2, 0.4, 0.6, 0.8]) AS edges FROM observed GROUP BY ALL
    ) USING (zone, technology, driver)
    WHERE value IS NOT NULL
)
SELECT zone, technology, driver, band, count(*) AS intervals, avg(value) AS mean_driver, avg(abs(error)) AS mae_mw,
    avg(error) AS bias_mw, sum(cost) AS cost_eur
FROM banded GROUP BY ALL
"""
