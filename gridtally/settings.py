"""Run configuration. Validation rejects settings that would cause data leakage or never produce a prediction."""

from dataclasses import dataclass
from datetime import date, time, timedelta
from enum import StrEnum

from gridtally.names import WEATHER_VARIABLES

# The local time by which grid operators (TSOs) must have published their forecast for the next day.
FORECAST_PUBLICATION_TIME = time(18)


class Horizon(StrEnum):
    """Forecast horizon: the schedule is fixed shortly before each interval, or the evening before delivery."""

    INTRADAY = "intraday"
    DAY_AHEAD = "day_ahead"


class Objective(StrEnum):
    """Training objective: predict the quantile that minimizes settlement cost, or the expected output."""

    EUROS = "euros"
    MW = "mw"


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of delivery days; a bound of None leaves that end open."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"the first day {self.first} is after the last day {self.last}"
            )


@dataclass(frozen=True)
class Turbine:
    """Turbine power curve parameters: cut-in, rated and cut-out wind speeds in m/s."""

    cut_in: float = 3.0
    rated: float = 12.5
    cut_out: float = 25.0


@dataclass(frozen=True)
class Learner:
    """Hyperparameters of the gradient-boosted trees that correct the ridge regression's residuals."""

    trees: int = 300
    rate: float = 0.06
    depth: int = 3
    seed: int = 0


@dataclass(frozen=True)
class Settings:
    """Market rules, features and training policy of a run."""

    # Deadlines and point-in-time data availability.
    timezone: str = "Europe/Brussels"
    horizon: Horizon = Horizon.INTRADAY
    day_ahead_deadline: time = FORECAST_PUBLICATION_TIME
    intraday_lead: timedelta = timedelta(hours=1)
    publication_lag: timedelta = timedelta(hours=1)

    # Weather. By default rows are not deduplicated, and wind direction uses an arithmetic rather than circular mean.
    weather_variables: tuple[str, ...] = WEATHER_VARIABLES
    weather_leads: tuple[int, ...] = (1, 2)
    profiled_sites: int = 5
    latest_weather_only: bool = False
    circular_wind_direction: bool = False

    # Features.
    turbine: Turbine = Turbine()
    neighbour_steps: tuple[int, ...] = (-3, -1, 1, 3)
    outturn_lag_hours: tuple[int, ...] = (2, 3, 4, 6, 12, 24)
    use_tso_forecast: bool = True

    # Walk-forward training. A window of None uses all history (an expanding window).
    refit_days: int = 30
    min_train_days: int = 90
    train_window_days: int | None = 90
    objective: Objective = Objective.EUROS
    cost_weighted: bool = True
    learner: Learner = Learner()

    def __post_init__(self) -> None:
        object.__setattr__(self, "horizon", Horizon(self.horizon))
        object.__setattr__(self, "objective", Objective(self.objective))
        if self.refit_days < 1 or self.min_train_days < 1:
            raise ValueError("refit_days and min_train_days must be at least 1")
        if (
            self.train_window_days is not None
            and self.train_window_days < self.min_train_days
        ):
            raise ValueError(
                f"a training window of {self.train_window_days} days can never hold "
                f"the minimum history of {self.min_train_days} days"
            )
        if self.horizon is Horizon.INTRADAY:
            invalid_lags = [
                lag
                for lag in self.outturn_lag_hours
                if timedelta(hours=lag) < self.min_outturn_lag
            ]
            if invalid_lags:
                raise ValueError(
                    f"outturn lags of {invalid_lags} hours are not published by the deadline; "
                    f"the legal minimum is {self.min_outturn_lag}"
                )
        elif (
            self.use_tso_forecast
            and self.day_ahead_deadline < FORECAST_PUBLICATION_TIME
        ):
            raise ValueError(
                f"the published forecast cannot be a feature before {FORECAST_PUBLICATION_TIME}"
            )

    @property
    def min_outturn_lag(self) -> timedelta:
        """Lag of the most recent outturn published by an interval's intraday deadline."""
        return self.intraday_lead + self.publication_lag


DEFAULT_SETTINGS = Settings()
DAY_AHEAD = Settings(horizon=Horizon.DAY_AHEAD)
ALL_DAYS = DayRange()
