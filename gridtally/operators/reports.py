"""Build the tables for the cost dashboard. Metrics are unrounded; rounding is left to the presentation layer.

The dashboard prices both imbalance directions at the long price. Under dual pricing its costs therefore
differ from those in the settlement table.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    hour,
    row_number,
)

from gridtally.functions.columns import all_not_null, mean_absolute_error, unpivot_cases
from gridtally.functions.market_time import format_month, in_day_range
from gridtally.functions.pricing import long_spread, single_price_cost
from gridtally.names import DAY, INTERVAL, SERIES, SERIES_DAY, TIME
from gridtally.operators.timeline import with_lookback_columns, with_row_offsets
from gridtally.settings import ALL_DAYS, DayRange

# Baseline schedules that a candidate can be compared against, mapped to their column names.
BASELINES = {"tso": "tso_forecast_mw", "pers": "persistence_mw"}
BOTH_BASELINES = tuple(BASELINES)

PERSISTENCE_ROWS = 2
ALL_BASELINES = 20


def _cost(schedule_col: str) -> Column:
    return single_price_cost(col(schedule_col), col("spread_eur_mwh"))


def _explode_baselines(
    baselines: Sequence[str], build_metrics: Callable[[str], dict[str, Column]]
) -> Column:
    if unknown := set(baselines) - set(BASELINES):
        raise ValueError(
            f"unknown baselines {sorted(unknown)}; choose from {BOTH_BASELINES}"
        )
    return unpivot_cases(
        "baseline", {name: build_metrics(BASELINES[name]) for name in baselines}
    )


def persistence_baseline(df: DataFrame, lag: timedelta | None = None) -> DataFrame:
    """Add `persistence_mw`: the actual from two rows earlier, or from exactly `lag` earlier if given.

    In quarter-hourly data two rows is only 30 minutes, so the value would not be available in time for trading.
    """
    if lag is None:
        return with_row_offsets(
            df, SERIES, {"persistence_mw": ("actual_mw", -PERSISTENCE_ROWS)}
        )
    return with_lookback_columns(
        df,
        SERIES,
        lag,
        lambda lookback: {
            "persistence_mw": F.max("actual_mw").over(lookback.exactly(lag))
        },
    )


def report_base(
    settled_df: DataFrame, persistence_lag: timedelta | None = None
) -> DataFrame:
    """Build the interval-level base table from settled rows that have a day-ahead price, an actual and a candidate."""
    valid_df = settled_df.filter(
        all_not_null(["price_day_ahead", "actual_mw", "candidate_mw"])
    )
    return persistence_baseline(valid_df, persistence_lag).select(
        *INTERVAL,
        DAY,
        format_month(col(DAY)).alias("month"),
        hour(TIME).alias("hour_utc"),
        "interval_hours",
        "actual_mw",
        "tso_forecast_mw",
        "candidate_mw",
        "persistence_mw",
        "price_day_ahead",
        col("price_long").alias("price_imbalance"),
        long_spread().alias("spread_eur_mwh"),
    )


def report_slice(base_df: DataFrame, days: DayRange = ALL_DAYS) -> DataFrame:
    """Filter the base table to the rows used for all metrics: those within `days` that have a persistence baseline."""
    return base_df.filter(
        col("persistence_mw").isNotNull() & in_day_range(col(DAY), days)
    )


def report_coverage(df: DataFrame) -> DataFrame:
    """Compute the UTC date range, interval and day counts, and mean spread per series."""
    return df.groupBy(*SERIES).agg(
        F.min(TIME).cast("date").alias("first_day"),
        F.max(TIME).cast("date").alias("last_day"),
        count("*").alias("intervals"),
        count_distinct(DAY).alias("days"),
        avg("spread_eur_mwh").alias("mean_spread_eur_mwh"),
    )


def report_totals(df: DataFrame) -> DataFrame:
    """Compute the TSO forecast cost, the model cost and the resulting savings per series."""
    tso_cost = F.sum(_cost("tso_forecast_mw"))
    model_cost = F.sum(_cost("candidate_mw"))
    return df.groupBy(*SERIES).agg(
        count("*").alias("report_intervals"),
        tso_cost.alias("tso_cost_eur"),
        model_cost.alias("model_cost_eur"),
        (tso_cost - model_cost).alias("saved_eur"),
    )


def report_kpi(df: DataFrame, baselines: Sequence[str] = BOTH_BASELINES) -> DataFrame:
    """Compute savings, model cost, model and baseline MAE, and model bias per series and baseline."""
    model_cost = F.sum(_cost("candidate_mw"))

    def build_metrics(baseline: str) -> dict[str, Column]:
        return {
            "intervals": count("*"),
            "saved_eur": F.sum(_cost(baseline)) - model_cost,
            "model_cost_eur": model_cost,
            "model_mae": mean_absolute_error("candidate_mw"),
            "base_mae": mean_absolute_error(baseline),
            "model_bias": avg(col("actual_mw") - col("candidate_mw")),
        }

    return df.groupBy(*SERIES).agg(_explode_baselines(baselines, build_metrics))


def _costs_in_thousands(baseline: str) -> dict[str, Column]:
    return {
        "baseline_k": F.sum(_cost(baseline)) / 1e3,
        "model_k": F.sum(_cost("candidate_mw")) / 1e3,
    }


def daily_cumulative_savings(
    df: DataFrame, baselines: Sequence[str] = BOTH_BASELINES
) -> DataFrame:
    """Compute daily baseline and model costs (thousands of euros) and cumulative savings (millions) per series and baseline."""

    def build_metrics(baseline: str) -> dict[str, Column]:
        return _costs_in_thousands(baseline) | {
            "saved": F.sum(_cost(baseline) - _cost("candidate_mw"))
        }

    daily_costs = df.groupBy(*SERIES_DAY).agg(
        _explode_baselines(baselines, build_metrics)
    )
    cumulative_window = (
        Window.partitionBy(*SERIES, "baseline")
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_savings = F.sum("saved").over(cumulative_window) / 1e6
    return daily_costs.select(
        *SERIES,
        "baseline",
        DAY,
        "baseline_k",
        "model_k",
        cumulative_savings.alias("cumulative_saved_m"),
    )


def cost_by_hour(df: DataFrame) -> DataFrame:
    """Compute model cost (thousands of euros), mean spread and model MAE per series and UTC hour."""
    return df.groupBy(*SERIES, "hour_utc").agg(
        (F.sum(_cost("candidate_mw")) / 1e3).alias("model_k"),
        avg("spread_eur_mwh").alias("mean_spread"),
        mean_absolute_error("candidate_mw").alias("mae"),
    )


def cost_by_month(
    df: DataFrame, baselines: Sequence[str] = BOTH_BASELINES
) -> DataFrame:
    """Compute baseline and model costs (thousands of euros) per series, baseline and delivery month."""
    monthly_costs = df.groupBy(*SERIES, "month").agg(
        _explode_baselines(baselines, _costs_in_thousands)
    )
    return monthly_costs.select(*SERIES, "baseline", "month", "baseline_k", "model_k")


def worst_intervals(df: DataFrame, top_n: int = ALL_BASELINES) -> DataFrame:
    """Return the `top_n` intervals with the highest model cost in each series."""
    rank = row_number().over(
        Window.partitionBy(*SERIES).orderBy(desc_nulls_last("cost_eur"), TIME)
    )
    ranked = df.withColumn("cost_eur", _cost("candidate_mw")).withColumn(
        "cost_rank", rank
    )
    return ranked.filter(col("cost_rank") <= top_n).select(
        *SERIES,
        "cost_rank",
        TIME,
        "actual_mw",
        col("candidate_mw").alias("model_mw"),
        (col("actual_mw") - col("candidate_mw")).alias("error_mw"),
        col("spread_eur_mwh").alias("spread"),
        "cost_eur",
    )


def cost_decomposition(df: DataFrame) -> DataFrame:
    """Decompose each schedule's cost into a systematic bias term and an error-spread covariance term."""
    hours = col("interval_hours")
    total_hours = F.sum(hours)
    mean_spread = F.sum(col("spread_eur_mwh") * hours) / total_hours

    def build_cost_terms(schedule_col: str) -> dict[str, Column]:
        bias = F.sum((col("actual_mw") - col(schedule_col)) * hours) / total_hours
        bias_term = total_hours * bias * mean_spread
        cost = F.sum(_cost(schedule_col))
        return {
            "total_hours": total_hours,
            "bias_mw": bias,
            "mean_spread": mean_spread,
            "bias_term_eur": bias_term,
            "covariance_term_eur": cost - bias_term,
            "cost_eur": cost,
        }

    schedules = {
        "tso": "tso_forecast_mw",
        "persistence": "persistence_mw",
        "candidate": "candidate_mw",
    }
    decomposition = unpivot_cases(
        "schedule",
        {name: build_cost_terms(column) for name, column in schedules.items()},
    )
    return (
        df.filter(col("spread_eur_mwh").isNotNull()).groupBy(*SERIES).agg(decomposition)
    )
