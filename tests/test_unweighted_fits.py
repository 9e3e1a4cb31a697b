"""Check that cost weights are computed only for cost-weighted models."""

from dataclasses import replace

from gridtally.jobs.marts import MartInputs
from gridtally.operators.backtest import walk_forward_predict
from gridtally.operators.features import feature_matrix
from tests.support import get_query_plan, write_tables
from tests.wind_farm import SETTINGS, make_wind_farm


def test_unweighted_backtest_skips_price_spread_percentiles(spark, tmp_path):
    settings = replace(SETTINGS, objective="mw", cost_weighted=False)
    mart_df = MartInputs.read(
        spark, write_tables(tmp_path, **make_wind_farm("A"))
    ).mart(settings)
    predictions_df = walk_forward_predict(
        feature_matrix(mart_df, settings), settings
    ).predictions
    assert "percentile" not in get_query_plan(predictions_df)
    assert not predictions_df.isEmpty()
