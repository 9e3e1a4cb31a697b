"""Tests for what the mart job writes to disk, and that materializing less leaves predictions unchanged."""

import pyarrow.parquet as pq
import pytest

from gridtally.jobs.marts import MartInputs, build_marts, publish_mart
from gridtally.jobs.outputs import OutputStore
from gridtally.names import TIME
from gridtally.operators.backtest import candidate_schedule, walk_forward_predict
from gridtally.operators.features import feature_matrix
from tests.support import collect_sorted, without_broadcast, write_tables
from tests.volume import written_tables
from tests.wind_farm import HOURS, SETTINGS, combine_farms, make_wind_farm


@pytest.fixture
def lake(tmp_path):
    """Return a lake with one zone that has enough history to train a model and one that does not."""
    short_history_farm = make_wind_farm("B")
    short_history_farm["market_log"] = [
        row for row in short_history_farm["market_log"] if row[TIME] < HOURS[96]
    ]
    return write_tables(
        tmp_path / "lake", **combine_farms(make_wind_farm("A"), short_history_farm)
    )


def test_mart_job_does_not_materialize_features(spark, lake, tmp_path):
    with written_tables(spark) as written_dfs:
        status_df = build_marts(spark, lake, str(tmp_path / "out"), SETTINGS)
    assert collect_sorted(status_df.filter("intervals_predicted > 0"), "zone") == [
        ("A",)
    ]
    assert written_dfs and not any("inputs" in df.columns for df in written_dfs)


def test_recomputed_and_materialized_features_give_identical_backtests(spark, lake):
    session = without_broadcast(spark)
    features_df = feature_matrix(
        publish_mart(MartInputs.read(session, lake), OutputStore(session), SETTINGS),
        SETTINGS,
    )
    materialized, recomputed = (
        walk_forward_predict(features_df, SETTINGS, store_inputs=store)
        for store in (True, False)
    )
    schedule = collect_sorted(candidate_schedule(recomputed))
    assert any(fit_date for *_, fit_date in schedule)
    assert schedule == collect_sorted(candidate_schedule(materialized))
    assert collect_sorted(recomputed.audit) == collect_sorted(materialized.audit)


def test_evenly_spaced_timestamps_compress_to_under_one_byte_each(
    spark, lake, tmp_path
):
    mart_df = publish_mart(
        MartInputs.read(spark, lake),
        OutputStore(spark, str(tmp_path / "out")),
        SETTINGS,
    )
    paths = list(tmp_path.glob("out/forecast_error/data/*/*.parquet"))
    timestamps = [ts for path in paths for ts in pq.read_table(path)[TIME].to_pylist()]
    assert sorted(timestamps) == sorted(HOURS + HOURS[:96])
    row_groups = [
        metadata.row_group(i)
        for metadata in map(pq.read_metadata, paths)
        for i in range(metadata.num_row_groups)
    ]
    assert sum(
        group.column(mart_df.columns.index(TIME)).total_compressed_size
        for group in row_groups
    ) < len(timestamps)
