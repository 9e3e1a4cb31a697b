"""Model-free baseline schedules and the metrics that compare a candidate schedule against them."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, try_divide

from gridtally.functions.columns import all_not_null, unpivot_cases, fraction_where
from gridtally.functions.pricing import settle
from gridtally.names import PRICES, SERIES
from gridtally.operators.intervals import forecast_error
from gridtally.operators.timeline import LookbackWindows, with_lookback_columns
from gridtally.settings import DEFAULT_SETTINGS, Settings

BIAS_WINDOW = timedelta(days=90)

# Schedules that a trading desk could actually have submitted, mapped to their column names.
REAL_SCHEDULES = {
    "tso": "tso_forecast_mw",
    "candidate": "candidate_mw",
    "persistence": "persistence_mw",
    "bias_shift": "shifted_mw",
}


def with_baseline_schedules(
    intervals_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    bias_window: timedelta = BIAS_WINDOW,
) -> DataFrame:
    """Add two baseline schedules that use only outturn published by the intraday deadline.

    `persistence_mw` is the most recent such outturn. `shifted_mw` is the published forecast plus
    `bias_mw`, its mean error over the `errors_used` intervals in the bias window.
    """
    lag = settings.min_outturn_lag

    def build_lookback_columns(lookback: LookbackWindows) -> dict[str, Column]:
        return {
            "persistence_mw": F.max("actual_mw").over(lookback.exactly(lag)),
            "errors_used": lookback.sum_between(
                forecast_error().isNotNull().cast("long"), bias_window, lag
            ),
            "error_total": lookback.sum_between(forecast_error(), bias_window, lag),
        }

    bias = try_divide("error_total", "errors_used")
    return (
        with_lookback_columns(
            intervals_df, SERIES, max(bias_window, lag), build_lookback_columns
        )
        .withColumns({"bias_mw": bias, "shifted_mw": col("tso_forecast_mw") + bias})
        .drop("error_total")
    )


def schedule_scoreboard(
    intervals_df: DataFrame, schedules: Mapping[str, str] = REAL_SCHEDULES
) -> DataFrame:
    """Score the given schedules, perfect foresight and a zero schedule on priced intervals where none is null."""
    actual = col("actual_mw")
    all_schedules = {name: col(column) for name, column in schedules.items()} | {
        "perfect": actual,
        "zero": lit(0.0),
    }
    baseline_cost = F.sum(settle(col("tso_forecast_mw")).cost_eur)

    def build_metrics(schedule: Column) -> dict[str, Column]:
        cost = F.sum(settle(schedule).cost_eur)
        return {
            "intervals": count("*"),
            "mae_mw": avg(F.abs(actual - schedule)),
            "bias_mw": avg(actual - schedule),
            "share_long": fraction_where(actual > schedule),
            "cost_eur": cost,
            "saved_eur": baseline_cost - cost,
            "cost_ratio": try_divide(cost, baseline_cost),
        }

    complete_df = intervals_df.filter(
        all_not_null(["actual_mw", *schedules.values(), *PRICES])
    )
    metrics_by_schedule = {
        name: build_metrics(schedule) for name, schedule in all_schedules.items()
    }
    return complete_df.groupBy(*SERIES).agg(
        unpivot_cases("schedule", metrics_by_schedule)
    )
