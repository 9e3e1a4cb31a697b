"""Weather is equi-joined on the hour, so an interval is not compared with every other hour of the day."""

import re
from dataclasses import replace

from gridtally.jobs.marts import MartInputs
from tests.support import get_query_plan, without_broadcast, write_tables
from tests.wind_farm import HOURS, SETTINGS, make_wind_farm


def test_weather_join_uses_hour_as_a_join_key(spark, tmp_path):
    inputs = MartInputs.read(
        without_broadcast(spark), write_tables(tmp_path, **make_wind_farm("A"))
    )
    mart_df = inputs.mart(replace(SETTINGS, horizon="day_ahead"))
    assert re.search(r"Left keys \[2\]: \[zone, hour_utc\]", get_query_plan(mart_df))
    assert mart_df.filter("wind_speed_100m_v IS NOT NULL").count() == len(HOURS)
