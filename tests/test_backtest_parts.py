"""Check that feature computation, storage and model fitting stay within each zone's partition."""

from gridtally.jobs.marts import MartInputs
from gridtally.operators.backtest import candidate_schedule, walk_forward_predict
from gridtally.operators.features import feature_matrix
from tests.support import collect_sorted, without_broadcast, write_tables
from tests.volume import count_full_shuffles, written_tables
from tests.wind_farm import HOURS, SETTINGS, combine_farms, make_wind_farm


def test_features_add_no_shuffle_and_are_stored_only_for_trainable_zones(
    spark, tmp_path
):
    short_history_farm = make_wind_farm("B")
    short_history_farm["market_log"] = [
        row
        for row in short_history_farm["market_log"]
        if row["valid_time_utc"] < HOURS[96]
    ]
    inputs = MartInputs.read(
        without_broadcast(spark),
        write_tables(
            tmp_path, **combine_farms(make_wind_farm("A"), short_history_farm)
        ),
    )
    with written_tables(spark) as written:
        backtest = walk_forward_predict(
            feature_matrix(inputs.mart(SETTINGS), SETTINGS), SETTINGS
        )
    assert count_full_shuffles(*written) == count_full_shuffles(inputs.mart(SETTINGS))
    assert collect_sorted(
        written[0].filter("inputs IS NOT NULL").select("zone").distinct()
    ) == [("A",)]
    # Model fits are still distributed across tasks when there is only one zone to train.
    assert count_full_shuffles(candidate_schedule(backtest)) == (
        spark.sparkContext.defaultParallelism > 1
    )
