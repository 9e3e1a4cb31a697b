"""Physics-based and cyclical feature encodings that a model would otherwise have to learn."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import hour, least, lit, minute, when

from gridtally.functions.parsing import finite_or_null
from gridtally.settings import Turbine


def power_fraction(speed: Column, turbine: Turbine = Turbine()) -> Column:
    """Return turbine output as a fraction of rated power: cubic up to rated speed, 0 outside the operating range."""
    ramp = (speed * speed * speed - turbine.cut_in**3) / (
        turbine.rated**3 - turbine.cut_in**3
    )
    is_operating = (speed >= turbine.cut_in) & (speed < turbine.cut_out)
    return when(is_operating, least(ramp, lit(1.0))).when(
        finite_or_null(speed).isNotNull(), 0.0
    )


def time_of_day_angle(timestamp: Column) -> Column:
    """Return the UTC time of day in radians, for a cyclical encoding in which 23:45 and 00:00 are adjacent."""
    return (hour(timestamp) + minute(timestamp) / 60) * (2 * math.pi) / 24
