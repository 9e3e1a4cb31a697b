"""Check that finding the zones with enough history does not shuffle raw log rows."""

from gridtally.jobs.marts import MartInputs
from gridtally.operators.mart import zone_inputs
from tests.support import get_query_plan, collect_sorted, write_tables
from tests.wind_farm import make_wind_farm


def test_each_log_is_aggregated_by_day_before_union(spark, tmp_path):
    inputs = MartInputs.read(spark, write_tables(tmp_path, **make_wind_farm("A")))
    zones_df = zone_inputs(inputs.market, inputs.weather)
    union_branches = (
        get_query_plan(zones_df)
        .split("\n\n")[0]
        .split("Union")[1]
        .split("Scan parquet")[:-1]
    )
    assert ["HashAggregate" in branch for branch in union_branches] == [True, True]
    # Daylight saving time starts within these 720 hours, so the last hour falls on a 31st day.
    assert collect_sorted(zones_df) == [("A", 31, 31, 31, False)]
