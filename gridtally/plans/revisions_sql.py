"""DuckDB SQL equivalents of the revision queries."""

from gridtally.plans.common_sql import (
    day_ahead_deadline_sql,
    local_to_utc,
    hours,
    build_intervals_sql,
    deduplicate_log_sql,
)
from gridtally.plans.ingest_sql import LANDED_MARKET_ROWS

LATEST_REVISION = deduplicate_log_sql("DESC")

AS_OF_SNAPSHOT = """
SELECT dataset, zone, variable, valid_time_utc, value, retrieved_at_utc FROM market_log
WHERE retrieved_at_utc <= TIMESTAMP '2025-03-01'
QUALIFY row_number() OVER (
    PARTITION BY dataset, zone, variable, valid_time_utc ORDER BY retrieved_at_utc DESC, value DESC) = 1
"""

AS_OF_MONTHLY_REPLAY = f"""
WITH instants AS (
    SELECT unnest(generate_series(date_trunc('month', min(retrieved_at_utc)) + INTERVAL 1 MONTH,
        date_trunc('month', max(retrieved_at_utc)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of_utc
    FROM market_log
), known AS (
    SELECT * FROM market_log JOIN instants ON retrieved_at_utc <= as_of_utc
    QUALIFY row_number() OVER (PARTITION BY as_of_utc, dataset, zone, variable, valid_time_utc
        ORDER BY retrieved_at_utc DESC, value DESC) = 1
)
SELECT as_of_utc, dataset, zone, variable, count(*) AS intervals_known, avg(known.value) AS mean_value,
    count(*) FILTER (known.value <> today.value) AS intervals_changed_since
FROM known JOIN ({LATEST_REVISION}) today USING (dataset, zone, variable, valid_time_utc)
GROUP BY ALL
"""

RESTATEMENT_AUDIT = f"""
WITH retrievals AS (
    SELECT dataset, zone, variable, valid_time_utc, retrieved_at_utc, max(value) AS value FROM market_log GROUP BY ALL
), steps AS (
    SELECT *, abs(value - lag(value) OVER (
        PARTITION BY dataset, zone, variable, valid_time_utc ORDER BY retrieved_at_utc)) AS change
    FROM retrievals
)
SELECT dataset, zone, variable, count(DISTINCT valid_time_utc) AS intervals,
    count(DISTINCT valid_time_utc) FILTER (change IS NOT NULL) AS intervals_refetched,
    count(DISTINCT valid_time_utc) FILTER (change > 0) AS intervals_restated,
    count(*) FILTER (change > 0) AS restatements,
    avg(change) FILTER (change > 0) AS mean_abs_change, max(change) FILTER (change > 0) AS max_abs_change,
    max({hours("valid_time_utc", "retrieved_at_utc")}) FILTER (change > 0) AS max_delay_hours
FROM steps GROUP BY ALL
"""

OUTTURN_KNOWN_AT_DEADLINE = f"""
WITH newest AS (
    SELECT f.zone, f.variable, f.valid_time_utc,
        max({{'time': a.valid_time_utc, 'retrieved': a.retrieved_at_utc, 'mw': a.value}}) AS known
    FROM (SELECT DISTINCT zone, variable, valid_time_utc FROM market_log WHERE dataset = 'day_ahead_forecast') f
    LEFT JOIN (SELECT * FROM market_log WHERE dataset = 'actual_generation') a
        ON a.zone = f.zone AND a.variable = f.variable
        AND a.retrieved_at_utc <= f.valid_time_utc - INTERVAL 1 HOUR
        AND a.valid_time_utc <= f.valid_time_utc - INTERVAL 2 HOUR
    GROUP BY ALL
)
SELECT n.zone, n.variable AS technology, n.valid_time_utc, known.time AS known_time_utc,
    known.retrieved AS known_retrieved_at_utc, known.mw AS known_actual_mw,
    {hours("known.time", "n.valid_time_utc")} AS age_hours, today.value - known.mw AS restated_by_mw
FROM newest n LEFT JOIN ({LATEST_REVISION}) today
    ON today.dataset = 'actual_generation' AND today.zone = n.zone AND today.variable = n.variable
    AND today.valid_time_utc = known.time
"""

DELIVERY_CALENDAR = f"""
WITH days AS (
    SELECT zone, count(DISTINCT dataset) AS expected,
        unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE AS delivery_date
    FROM market_log GROUP BY zone
), landed AS (
    SELECT zone, delivery_date, expected, count(DISTINCT dataset) AS datasets_landed
    FROM days LEFT JOIN market_log USING (zone, delivery_date) GROUP BY ALL
)
SELECT zone, delivery_date, {local_to_utc("delivery_date")} AS start_utc, {local_to_utc("delivery_date + 1")} AS end_utc,
    {hours("start_utc", "end_utc")}::INT AS day_hours, {day_ahead_deadline_sql("delivery_date")} AS deadline_utc,
    datasets_landed, datasets_landed < expected AS needs_backfill
FROM landed
"""

SERIES_RESOLUTION = """
WITH steps AS (
    SELECT *, epoch(valid_time_utc)
        - epoch(lag(valid_time_utc) OVER (PARTITION BY dataset, zone, variable ORDER BY valid_time_utc)) AS step
    FROM (SELECT DISTINCT dataset, zone, variable, valid_time_utc FROM market_log)
)
SELECT dataset, zone, variable, count(*) AS intervals, max(usual) AS median_step_seconds,
    min(step) AS min_step_seconds, max(step) AS max_step_seconds, count(*) FILTER (step <> usual) AS irregular_steps
FROM (SELECT *, median(step) OVER (PARTITION BY dataset, zone, variable) AS usual FROM steps)
GROUP BY ALL
"""

MARKET_INTERVALS = build_intervals_sql(LATEST_REVISION)

CURRENT_VALUE_UPSERT = f"""
WITH offers AS (
    SELECT *, true AS stored FROM ({LATEST_REVISION})
    UNION ALL BY NAME SELECT *, false AS stored FROM ({LANDED_MARKET_ROWS})
)
SELECT dataset, zone, variable, valid_time_utc, value, retrieved_at_utc,
    CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER same_key THEN 'updated' ELSE 'inserted' END AS outcome
FROM offers
WINDOW same_key AS (PARTITION BY dataset, zone, variable, valid_time_utc)
QUALIFY row_number() OVER (same_key ORDER BY retrieved_at_utc DESC, value DESC, stored DESC) = 1
"""

_CHANGED_CONDITION = " OR ".join(
    f"abs(n.{column} - o.{column}) >= 1e-9 OR (n.{column} IS NULL) <> (o.{column} IS NULL)"
    for column in (
        "interval_hours",
        "tso_forecast_mw",
        "actual_mw",
        "price_day_ahead",
        "price_long",
        "price_short",
    )
)

MARKET_INTERVALS_REFRESH = f"""
SELECT zone, technology, valid_time_utc,
    CASE WHEN o.delivery_date IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
    n.* EXCLUDE (zone, technology, valid_time_utc)
FROM ({build_intervals_sql(CURRENT_VALUE_UPSERT)}) n
LEFT JOIN ({MARKET_INTERVALS}) o USING (zone, technology, valid_time_utc)
WHERE {_CHANGED_CONDITION}
"""
