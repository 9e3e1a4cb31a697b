"""Building the feature matrix shuffles the mart's wide rows only once."""

import pytest

from gridtally import Settings
from gridtally.names import DEADLINE, PRICES
from gridtally.operators.features import feature_matrix
from gridtally.sources.scratch import materialize
from tests.support import make_series_df, get_shuffle_row_counts, times

ROWS = 240


@pytest.fixture(scope="module")
def mart(spark):
    numeric_columns = ("wind_speed_100m_v", "tso_forecast_mw", "actual_mw", *PRICES)
    schema = ", ".join(
        [f"{DEADLINE} timestamp_ntz", *[f"{name} double" for name in numeric_columns]]
    )
    rows = [
        (time, time, *range(len(numeric_columns))) for time in times("2026-01-15", ROWS)
    ]
    return materialize(make_series_df(spark, schema, rows), "mart")


def count_full_shuffles(mart, horizon):
    return sum(
        count > ROWS / 2
        for count in get_shuffle_row_counts(
            feature_matrix(mart, Settings(horizon=horizon))
        )
    )


def test_lag_and_neighbour_features_share_one_shuffle(mart):
    assert count_full_shuffles(mart, "intraday") == 1


def test_bounding_windows_at_end_of_day_adds_no_shuffle(mart):
    assert count_full_shuffles(mart, "day_ahead") == 1
