from datetime import date, time, timedelta

import pytest

from gridtally import DayRange, Horizon, Settings


@pytest.mark.parametrize(
    ("choices", "complaint"),
    [
        ({"outturn_lag_hours": (1, 2)}, "not published by the deadline"),
        ({"publication_lag": timedelta(minutes=61)}, "not published by the deadline"),
        ({"train_window_days": 60}, "can never hold"),
        (
            {"horizon": "day_ahead", "day_ahead_deadline": time(12)},
            "cannot be a feature",
        ),
        ({"refit_days": 0}, "at least 1"),
        ({"horizon": "weekly"}, "not a valid Horizon"),
    ],
)
def test_invalid_settings_are_rejected(choices, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings(**choices)


def test_expanding_window_allows_any_min_train_days():
    assert (
        Settings(train_window_days=None, min_train_days=10_000).train_window_days
        is None
    )


def test_horizon_accepts_string():
    assert Settings(horizon="day_ahead").horizon is Horizon.DAY_AHEAD


def test_reversed_day_range_is_rejected():
    with pytest.raises(ValueError, match="after the last day"):
        DayRange(date(2026, 1, 2), date(2026, 1, 1))
