"""The report job, which builds the tables for the cost dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridtally.jobs.outputs import OutputStore, sort_for_storage
from gridtally.operators import reports
from gridtally.selection import SELECT_ALL, Selection
from gridtally.settings import ALL_DAYS, DayRange


def build_report(
    settled: DataFrame,
    output_dir: str,
    days: DayRange = ALL_DAYS,
    baselines: Sequence[str] = reports.BOTH_BASELINES,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Publish the dashboard tables from a settlement table, and return the interval extract.

    The interval and coverage extracts include all days, so that a dashboard can offer any date range. The other
    tables cover `days` and compare against `baselines`. A rerun overwrites the selected series in every table.
    """
    outputs = OutputStore(settled.sparkSession, output_dir, selection)
    extract = outputs.publish(
        "report_intervals",
        sort_for_storage(reports.report_base(selection.keep(settled))),
    )
    slice_df = reports.report_slice(extract, days)
    outputs.publish_all(
        {
            "report_coverage": reports.report_coverage(reports.report_slice(extract)),
            "report_kpi": reports.report_kpi(slice_df, baselines),
            "report_daily": reports.daily_cumulative_savings(slice_df, baselines),
            "report_hourly": reports.cost_by_hour(slice_df),
            "report_monthly": reports.cost_by_month(slice_df, baselines),
            "report_worst_intervals": reports.worst_intervals(slice_df),
        }
    )
    return extract
