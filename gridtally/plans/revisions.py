"""Queries on the revision log: latest values, as-of snapshots, restatements and time coverage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally.jobs.outputs import OutputStore, run_concurrently
from gridtally.jobs.refresh import merge_current, publish_intervals, refresh_intervals
from gridtally.operators import coverage, intervals, revisions
from gridtally.operators.market_payloads import market_rows, parse_responses
from gridtally.sources.inputs import read_table
from gridtally.sources.schemas import SCHEMAS
from gridtally.sources.scratch import materialize


def _load_fetched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed_df = market_rows(
        parse_responses(read_table(spark, data_dir, "market_responses"))
    ).dropna(subset="value")
    return materialize(parsed_df.select(*SCHEMAS["market_log"]), "market-rows")


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of every forecast, outturn and price."""
    return revisions.latest_revision(read_table(spark, data_dir, "market_log"))


def as_of_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the market values known at `as_of`."""
    return revisions.as_of_snapshot(read_table(spark, data_dir, "market_log"), as_of)


def as_of_monthly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the snapshot at the start of each month and count the values that have changed since."""
    return revisions.monthly_replay(read_table(spark, data_dir, "market_log"))


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency, magnitude and delay of restatements to published values."""
    return revisions.restatement_audit(read_table(spark, data_dir, "market_log"))


def outturn_known_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest outturn actually retrieved by each interval's deadline, with its later restatement."""
    return revisions.outturn_known_at_deadline(
        read_table(spark, data_dir, "market_log")
    )


def delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's delivery days with their bounds and deadline, flagging those that need a backfill."""
    return coverage.delivery_calendar(read_table(spark, data_dir, "market_log"))


def series_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each market series' resolution and count irregular steps caused by gaps or resolution changes."""
    return coverage.infer_resolution(read_table(spark, data_dir, "market_log"))


def market_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every forecast interval with its outturn, error and prices, including zones without weather data."""
    return intervals.market_intervals(read_table(spark, data_dir, "market_log"))


def current_value_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log's current values, upsert the fetched responses, and return each key's merge outcome."""
    log_df = read_table(spark, data_dir, "market_log")
    output_store = OutputStore(spark, output_dir)
    fetched_df, _ = run_concurrently(
        spark,
        lambda: _load_fetched_rows(spark, data_dir),
        lambda: merge_current(log_df, output_store),
    )
    changes_df = merge_current(fetched_df, output_store)
    return revisions.with_merge_outcome(output_store.read("current_values"), changes_df)


def market_intervals_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the interval table, refresh it with the fetched responses, and return the changed intervals."""
    log_df = read_table(spark, data_dir, "market_log")
    output_store = OutputStore(spark, output_dir)
    fetched_df, _ = run_concurrently(
        spark,
        lambda: _load_fetched_rows(spark, data_dir),
        lambda: publish_intervals(log_df, output_store),
    )
    return refresh_intervals(log_df.unionByName(fetched_df), fetched_df, output_store)
