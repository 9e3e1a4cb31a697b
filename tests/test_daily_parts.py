"""Shuffle volume of the daily model job."""

from gridtally.jobs.daily import schedule_new_days
from tests.support import without_broadcast, write_tables
from tests.volume import count_full_shuffles, written_tables
from tests.wind_farm import HOURS, SETTINGS, make_wind_farm


def test_intervals_are_shuffled_only_for_mart_build_and_training(spark, tmp_path):
    session = without_broadcast(spark)
    lake = write_tables(tmp_path / "lake", **make_wind_farm("A"))
    with written_tables(spark) as written_dfs:
        new_days_df = schedule_new_days(
            session, lake, str(tmp_path / "models"), str(tmp_path / "out"), SETTINGS
        )
    assert new_days_df.count() == len(HOURS)
    assert count_full_shuffles(*written_dfs, new_days_df) <= 5
