"""Data skew tests: a hot key must be spread across tasks or aggregated before the shuffle."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, floor, lit, spark_partition_id

from gridtally.functions.market_time import interval_literal, instant
from gridtally.operators.joins import salted_join
from gridtally.operators.timeline import with_lookback_columns, with_row_offsets
from gridtally.sources import lake
from tests.support import HOUR, QUARTER_HOUR, at, make_interval_rows, table

ROWS = 100_000


@pytest.fixture(scope="module")
def one_series(spark):
    """Return about three years of data for one zone, with broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    valid_time = instant(at("2024-01-01")) + interval_literal(QUARTER_HOUR) * col("id")
    return session.range(ROWS).select(
        concat(lit("zone "), floor(col("id") / ROWS)).alias("zone"),
        valid_time.alias("valid_time_utc"),
        "id",
    )


def get_max_task_share(df, result_col):
    """Return the fraction of rows processed by the largest task in the final stage.

    Aggregating `result_col` prevents the optimizer from pruning that stage.
    """
    partition_stats = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max(result_col))
        .collect()
    )
    assert sum(partition.rows for partition in partition_stats) == ROWS
    return max(partition.rows for partition in partition_stats) / ROWS


def test_row_offsets_spread_series_across_tasks(one_series):
    assert (
        get_max_task_share(
            with_row_offsets(one_series, ["zone"], {"earlier": ("id", -3)}), "earlier"
        )
        < 0.25
    )


def test_lookback_columns_spread_series_across_tasks(one_series):
    def build_columns(lookback):
        return {"earlier": F.max("id").over(lookback.exactly(HOUR))}

    assert (
        get_max_task_share(
            with_lookback_columns(
                one_series, ["zone"], timedelta(days=1), build_columns
            ),
            "earlier",
        )
        < 0.25
    )


def test_salted_join_spreads_hot_key_across_tasks(one_series):
    summary_df = one_series.groupBy("zone").agg(F.max("id").alias("largest"))
    assert (
        get_max_task_share(salted_join(one_series, summary_df, ["zone"]), "largest")
        < 0.25
    )


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake, "ROWS_PER_WRITER", 1000)
    table(
        spark, "market_log", make_interval_rows(at("2026-01-15"), 1) * 4000
    ).repartition(4).write.parquet(f"{tmp_path}/copies")
    log_table = lake.LogTable(spark, str(tmp_path), lake.MARKET)
    log_table.append(spark.read.parquet(f"{tmp_path}/copies"))
    assert log_table.scan().count() == 4000 and len(log_table.scan().inputFiles()) > 1
