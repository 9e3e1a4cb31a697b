"""Check that marts built from different versions of a market log reuse the same weather data."""

from gridtally.jobs.marts import MartInputs
from gridtally.operators.mart import point_in_time_mart
from gridtally.operators.revisions import first_published
from tests.support import (
    RETRIEVED_AT,
    HOUR,
    assert_same_rows,
    make_interval_rows,
    get_query_plan,
    write_tables,
)
from tests.wind_farm import HOURS, SETTINGS, make_wind_farm


def test_builds_mart_per_market_version_without_rescanning_weather_log(spark, tmp_path):
    farm = make_wind_farm("A")
    farm["market_log"] += make_interval_rows(
        HOURS[5], 1, 2, retrieved=RETRIEVED_AT + HOUR
    )
    inputs = MartInputs.read(spark, write_tables(tmp_path, **farm))
    market_versions = [first_published(inputs.market), inputs.market]
    for market_df, mart_df in zip(
        market_versions,
        inputs.marts_of(
            inputs.sites.select("zone").distinct(), market_versions, SETTINGS
        ),
    ):
        assert "weather_log" not in get_query_plan(mart_df)
        assert_same_rows(
            mart_df,
            point_in_time_mart(market_df, inputs.weather, inputs.sites, SETTINGS),
        )
