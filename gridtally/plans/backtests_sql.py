"""DuckDB reference SQL for the backtest plan and its per-fold statistics. Predictions have no SQL equivalent."""

from gridtally.plans.marts_sql import FEATURE_MATRIX
from gridtally.plans.revisions_sql import MARKET_INTERVALS

_FOLD_CTES = f"""
WITH RECURSIVE features AS MATERIALIZED (
    SELECT i.*, complete FROM ({FEATURE_MATRIX}) JOIN ({MARKET_INTERVALS}) i USING (zone, technology, valid_time_utc)
), days AS (
    SELECT zone, technology, delivery_date AS day, min(valid_time_utc) - INTERVAL 2 HOUR AS cutoff_utc,
        bool_or(complete) AS predictable
    FROM features GROUP BY ALL
), histories AS (
    SELECT d.*, f.* EXCLUDE (zone, technology)
    FROM days d LEFT JOIN (SELECT * FROM features WHERE complete AND actual_mw IS NOT NULL) f
        ON f.zone = d.zone AND f.technology = d.technology
        AND f.valid_time_utc <= cutoff_utc AND f.valid_time_utc > cutoff_utc - INTERVAL 90 DAY
), sizes AS MATERIALIZED (
    SELECT zone, technology, day, cutoff_utc, predictable, count(valid_time_utc) AS n_train,
        count(DISTINCT delivery_date) AS train_days, max(valid_time_utc) AS max_train_valid_time_utc
    FROM histories GROUP BY ALL
), refits AS (
    SELECT zone, technology, min(day) AS day FROM sizes WHERE train_days >= 90 GROUP BY ALL
    UNION ALL
    SELECT zone, technology, min(s.day) FROM refits r JOIN sizes s USING (zone, technology)
    WHERE train_days >= 90 AND s.day >= r.day + 30 GROUP BY ALL
), folds AS (
    SELECT * RENAME (day AS fit_date), price_day_ahead + price_long + price_short IS NOT NULL AS priced,
        abs(price_day_ahead - price_long) AS abs_spread
    FROM histories JOIN refits USING (zone, technology, day)
), taus AS (
    SELECT zone, technology, fit_date, count(*) AS n_train, count(*) FILTER (priced) AS n_priced,
        avg(greatest(price_day_ahead - price_long, 0)) FILTER (priced) AS c_long,
        avg(greatest(price_short - price_day_ahead, 0)) FILTER (priced) AS c_short,
        CASE WHEN bool_or(price_long <> price_short) FILTER (priced) AND c_long + c_short > 0
            THEN least(greatest(c_long / (c_long + c_short), 0.05), 0.95) END AS tau
    FROM folds GROUP BY zone, technology, fit_date
)
"""

WALK_FORWARD_AUDIT = f"""
{_FOLD_CTES}
SELECT s.zone, s.technology, day AS delivery_date, cutoff_utc, s.n_train, train_days, max_train_valid_time_utc,
    train_days >= 90 AS eligible, day IS NOT DISTINCT FROM t.fit_date AS refit, eligible AND predictable AS predicted,
    CASE WHEN eligible THEN t.fit_date END AS fit_date, CASE WHEN eligible THEN t.tau END AS tau
FROM sizes s ASOF LEFT JOIN taus t ON t.zone = s.zone AND t.technology = s.technology AND day >= t.fit_date
"""

FOLD_COST_TAU = f"{_FOLD_CTES} SELECT *, CASE WHEN tau IS NULL THEN 'mw' ELSE 'euros' END AS objective FROM taus"

FOLD_COST_WEIGHTS = f"""
{_FOLD_CTES}, capped AS (
    SELECT *, CASE WHEN abs_spread IS NULL THEN middle ELSE least(abs_spread, cap) END AS size
    FROM folds JOIN (
        SELECT zone, technology, fit_date, median(abs_spread) AS middle, quantile_cont(abs_spread, 0.99) AS cap
        FROM folds GROUP BY ALL
    ) USING (zone, technology, fit_date)
)
SELECT zone, technology, fit_date, valid_time_utc, abs_spread,
    CASE WHEN avg(size) OVER fit > 0 THEN greatest(size / avg(size) OVER fit, 0.05) END AS weight
FROM capped WINDOW fit AS (PARTITION BY zone, technology, fit_date)
"""
