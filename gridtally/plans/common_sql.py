"""Shared DuckDB SQL fragments used by the query definitions."""

from gridtally.names import WEATHER_VARIABLES


def local(utc_time: str) -> str:
    """Return SQL that converts a UTC timestamp to Brussels local time."""
    return f"timezone('Europe/Brussels', timezone('UTC', {utc_time}))"


def local_to_utc(local_time: str) -> str:
    """Return SQL that converts a Brussels local timestamp to UTC."""
    return f"timezone('UTC', timezone('Europe/Brussels', ({local_time})::TIMESTAMP))"


def day_ahead_deadline_sql(delivery_date: str) -> str:
    """Return SQL for the day-ahead deadline of a delivery date, in UTC."""
    return local_to_utc(f"{delivery_date} - INTERVAL 6 HOUR")


def hours(start: str, end: str) -> str:
    """Return SQL for the elapsed hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3.6e9)"


def number(column: str) -> str:
    """Return SQL that parses a string as a finite double, or yields null if it is invalid."""
    value = f"TRY_CAST(trim({column}) AS DOUBLE)"
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    return f"(CASE WHEN regexp_full_match({column}, {pattern}) AND isfinite({value}) THEN {value} END)"


def format_each(template: str, values: tuple | range = WEATHER_VARIABLES) -> str:
    """Substitute each value for `{0}` in the template and join the results with commas."""
    return ", ".join(template.format(value) for value in values)


def directional_cost(schedule: str) -> str:
    """Return SQL for a schedule's imbalance cost, using the long or short price depending on the direction."""
    price = f"CASE WHEN actual_mw >= {schedule} THEN price_long ELSE price_short END"
    return f"((actual_mw - {schedule}) * interval_hours * (price_day_ahead - {price}))"


def deduplicate_log_sql(sort_order: str) -> str:
    """Return SQL that deduplicates the market log to one row per dataset, zone, variable and time.

    Keeps the first row by retrieval time in `sort_order`, breaking ties by the larger value.
    """
    return f"""
    SELECT dataset, zone, variable, valid_time_utc, value, retrieved_at_utc FROM market_log
    QUALIFY row_number() OVER (
        PARTITION BY dataset, zone, variable, valid_time_utc ORDER BY retrieved_at_utc {sort_order}, value DESC) = 1
    """


def build_intervals_sql(source_query: str) -> str:
    """Return SQL that builds the interval table by joining actuals and prices to forecasts.

    `source_query` must return one value per dataset, zone, variable and time.
    """

    def left_join(alias: str, condition: str) -> str:
        key_condition = (
            f"{alias}.zone = f.zone AND {alias}.valid_time_utc = f.valid_time_utc"
        )
        return f"LEFT JOIN chosen {alias} ON {key_condition} AND {condition}"

    next_time = "lead(f.valid_time_utc) OVER (PARTITION BY f.zone, f.variable ORDER BY f.valid_time_utc)"
    return f"""
    WITH chosen AS MATERIALIZED ({source_query})
    SELECT f.zone, f.variable AS technology, f.valid_time_utc,
        {local("f.valid_time_utc")}::DATE AS delivery_date,
        coalesce({hours("f.valid_time_utc", next_time)}, 0.25) AS interval_hours,
        f.value AS tso_forecast_mw, a.value AS actual_mw, a.value - f.value AS tso_error_mw,
        d.value AS price_day_ahead, l.value AS price_long, s.value AS price_short
    FROM chosen f
    {left_join("a", "a.dataset = 'actual_generation' AND a.variable = f.variable")}
    {left_join("d", "d.dataset = 'day_ahead_price'")}
    {left_join("l", "l.dataset = 'imbalance_price' AND l.variable = 'Long'")}
    {left_join("s", "s.dataset = 'imbalance_price' AND s.variable = 'Short'")}
    WHERE f.dataset = 'day_ahead_forecast'
    """


def with_table_filters(query: str, **conditions: str) -> str:
    """Wrap a query in CTEs that filter each named table by its condition."""
    ctes = ", ".join(
        f"{name} AS (SELECT * FROM {name} WHERE {condition})"
        for name, condition in conditions.items()
    )
    return f"WITH {ctes} SELECT * FROM ({query})"
