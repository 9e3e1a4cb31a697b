"""Lag features on zone-partitioned data are computed without replicating rows into calendar blocks."""

from gridtally.operators.features import outturn_features
from gridtally.operators.zone_parts import repartition_by_zone
from tests.support import assert_same_rows, get_query_plan, make_series_df, times


def test_zone_partitioned_lags_match_block_lags_without_exploding_rows(spark):
    values = [
        (time, step, 2 * step)
        for step, time in enumerate(times("2026-01-15", 24 * 40))
        if step % 7
    ]
    series_df = make_series_df(
        spark, "tso_forecast_mw double, actual_mw double", values
    )
    lagged_df = outturn_features(repartition_by_zone(series_df, 2))
    assert "Generate" not in get_query_plan(lagged_df)
    assert_same_rows(lagged_df, outturn_features(series_df))
