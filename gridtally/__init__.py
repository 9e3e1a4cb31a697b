"""Point-in-time forecasting, settlement and market analytics for electricity data on Spark."""

from gridtally.selection import Selection
from gridtally.settings import DayRange, Horizon, Learner, Objective, Settings, Turbine

__all__ = [
    "DayRange",
    "Horizon",
    "Learner",
    "Objective",
    "Selection",
    "Settings",
    "Turbine",
]
