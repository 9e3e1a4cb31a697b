import pytest

from gridtally import Settings
from gridtally.errors import InvalidInputError
from gridtally.operators.features import (
    feature_columns,
    feature_matrix,
    outturn_features,
    shape_features,
)
from gridtally.plans import marts
from gridtally.settings import DAY_AHEAD
from tests.support import QUARTER_HOUR, at, collect_sorted, make_series_df, times


def column(df, name):
    return [value for _, value in collect_sorted(df, "valid_time_utc", name)]


@pytest.fixture(scope="module")
def around_midnight(spark):
    """Return three intervals of one delivery day and two of the next."""
    return make_series_df(
        spark,
        "wind_speed_100m_v double",
        [*zip(times("2026-01-15 20:00", 5), [1, None, 4, 8, 16], strict=True)],
    )


def test_neighbour_features_use_row_offsets_and_do_not_skip_nulls(around_midnight):
    features_df = shape_features(around_midnight)
    assert column(features_df, "wind_speed_100m_v_tm1") == [None, 1, None, 4, 8]
    assert column(features_df, "wind_speed_100m_v_tp3") == [8, 16, None, None, None]
    assert column(features_df, "wind_speed_100m_v_roll3") == pytest.approx(
        [1, 2.5, 6, 28 / 3, 12]
    )
    assert column(features_df, "wind_speed_100m_v_delta") == [None, None, None, 4, 8]


def test_day_ahead_lead_features_are_clamped_to_the_delivery_day(around_midnight):
    features_df = shape_features(around_midnight, DAY_AHEAD)
    assert column(features_df, "wind_speed_100m_v_tp1") == [None, 4, 4, 16, 16]
    assert column(features_df, "wind_speed_100m_v_tp3") == [4, 4, 4, 16, 16]
    assert column(features_df, "wind_speed_100m_v_tm1") == [None, 1, None, 4, 8]


def test_outturn_lags_stay_two_hours_when_the_resolution_changes(spark):
    timestamps = times("2026-01-15 00:00", 3) + times(
        "2026-01-15 03:00", 5, QUARTER_HOUR
    )
    df = make_series_df(
        spark,
        "actual_mw double, tso_forecast_mw double",
        [(t, 10 * n, n) for n, t in enumerate(timestamps)],
    )
    lagged_df = outturn_features(df)
    assert column(lagged_df, "actual_lag2h") == [
        None,
        None,
        0,
        10,
        None,
        None,
        None,
        20,
    ]
    assert column(lagged_df, "tso_error_lag2h")[-1] == 18
    assert column(lagged_df, "persistence_gap")[-1] == 13
    assert outturn_features(df, DAY_AHEAD).columns == df.columns


def test_feature_columns_are_restricted_to_the_allow_list(spark, odd_dir):
    forbidden = {
        "actual_mw",
        "tso_error_mw",
        "price_day_ahead",
        "price_long",
        "savings_eur",
        "delivery_date",
    }
    available = {*marts.feature_matrix(spark, odd_dir).columns, *forbidden}
    no_tso_settings = Settings(horizon="day_ahead", use_tso_forecast=False)
    assert [
        len(feature_columns(available, settings))
        for settings in (Settings(), DAY_AHEAD, no_tso_settings)
    ] == [57, 44, 37]
    assert forbidden.isdisjoint(feature_columns(available))
    assert not any(
        "tso" in name for name in feature_columns(available, no_tso_settings)
    )


def test_rejects_mart_without_feature_columns(spark):
    with pytest.raises(InvalidInputError, match="no feature columns"):
        feature_matrix(
            make_series_df(spark, "actual_mw double", [(at("2026-01-15"), 1)])
        )
