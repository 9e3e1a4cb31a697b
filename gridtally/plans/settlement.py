"""Queries that price forecast errors, using the trading desk's latest nominations as the candidate schedule."""

from pyspark.sql import DataFrame, SparkSession

from gridtally.jobs.marts import settle_schedule
from gridtally.jobs.outputs import OutputStore
from gridtally.jobs.report import build_report
from gridtally.names import INTERVAL
from gridtally.operators import reports, schedules, settlement
from gridtally.operators.intervals import (
    latest_nominations,
    spine_join,
    build_intervals_with_hours,
)
from gridtally.settings import ALL_DAYS, DayRange
from gridtally.sources.inputs import read_table
from gridtally.sources.scratch import create_scratch_folder


def _load_nominated_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    schedule_df = latest_nominations(read_table(spark, data_dir, "nominations"))
    return build_intervals_with_hours(
        read_table(spark, data_dir, "market_log"), schedule_df
    )


def _load_report_rows(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    return reports.report_slice(
        reports.report_base(_load_nominated_intervals(spark, data_dir)), days
    )


def tso_cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline cost (the cost of the TSO's forecast error) per series and day."""
    return settlement.tso_cost_by_day(
        build_intervals_with_hours(read_table(spark, data_dir, "market_log"))
    )


def resettlement_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in daily forecast error cost caused by restatements."""
    return settlement.resettlement_by_day(
        build_intervals_with_hours(
            read_table(spark, data_dir, "market_log"), with_first=True
        )
    )


def settlement_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the per-interval settlement of the TSO forecast and the candidate schedule."""
    schedule_df = latest_nominations(read_table(spark, data_dir, "nominations"))
    return settle_schedule(
        read_table(spark, data_dir, "market_log"),
        schedule_df,
        OutputStore(spark, output_dir),
    )


def settlement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline cost, candidate cost and savings per series."""
    settlement_df = settlement.settlement_mart(
        _load_nominated_intervals(spark, data_dir)
    )
    return settlement.settlement_summary(settlement_df).drop("scored_baseline_cost_eur")


def unit_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return savings per MWh generated and annualized savings per installed MW."""
    settlement_df = settlement.settlement_mart(
        _load_nominated_intervals(spark, data_dir)
    )
    return settlement.unit_savings(
        settlement_df, read_table(spark, data_dir, "installed_capacity")
    )


def causal_bias_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a model-free, bias-corrected schedule: the TSO forecast plus its trailing mean error."""
    baselines_df = schedules.with_baseline_schedules(
        spine_join(read_table(spark, data_dir, "market_log"))
    )
    return baselines_df.select(
        *INTERVAL, "tso_forecast_mw", "errors_used", "bias_mw", "shifted_mw"
    )


def schedule_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate schedule with the TSO, persistence, bias-shift, perfect-foresight and zero baselines."""
    return schedules.schedule_scoreboard(
        schedules.with_baseline_schedules(_load_nominated_intervals(spark, data_dir))
    )


def cost_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each schedule's cost into a bias term and a covariance term between error and price spread."""
    return reports.cost_decomposition(_load_report_rows(spark, data_dir))


def report_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cost dashboard tables and return the interval-level extract."""
    return build_report(
        _load_nominated_intervals(spark, data_dir),
        output_dir or create_scratch_folder(spark, "outputs"),
    )


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's date range, interval and day counts, and mean price spread."""
    return reports.report_coverage(_load_report_rows(spark, data_dir))


def report_kpi(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return savings in euros against each baseline, along with candidate cost, MAE and bias."""
    return reports.report_kpi(_load_report_rows(spark, data_dir, days))


def report_daily_savings(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return daily baseline and candidate costs with cumulative savings."""
    return reports.daily_cumulative_savings(_load_report_rows(spark, data_dir, days))


def report_cost_by_hour(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Aggregate the candidate cost by hour of day."""
    return reports.cost_by_hour(_load_report_rows(spark, data_dir, days))


def report_cost_by_month(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Aggregate the baseline and candidate costs by delivery month."""
    return reports.cost_by_month(_load_report_rows(spark, data_dir, days))


def report_worst_intervals(
    spark: SparkSession, data_dir: str, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Return the top 20 intervals by candidate cost for each series."""
    return reports.worst_intervals(_load_report_rows(spark, data_dir, days))
