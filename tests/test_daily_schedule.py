"""Tests for the daily model job, using synthetic wind farm data that arrives incrementally."""

from dataclasses import replace
from datetime import date

import pytest

from gridtally.errors import InvalidInputError
from gridtally.jobs.daily import schedule_new_days
from gridtally.jobs.marts import MartInputs, publish_candidate
from gridtally.jobs.outputs import OutputStore
from gridtally.operators.walk_forward import AUDIT_COLUMNS
from gridtally.settings import Learner
from gridtally.sources.published import PublishedTable
from tests.support import assert_same_rows, collect_sorted, write_tables
from tests.wind_farm import SETTINGS, combine_farms, make_wind_farm

FIRST_RUN_END_DATE = date(2026, 3, 25)


@pytest.fixture
def lakes(tmp_path):
    """Return two lakes: one with the first 16 days of one zone, and one with all days and a second zone."""
    farm = make_wind_farm("old")
    initial_tables = {
        name: [
            row
            for row in rows
            if row.get("delivery_date", date.min) <= FIRST_RUN_END_DATE
        ]
        for name, rows in farm.items()
    }
    full_tables = combine_farms(farm, make_wind_farm("new"))
    return write_tables(tmp_path / "early", **initial_tables), write_tables(
        tmp_path / "late", **full_tables
    )


def test_incremental_run_matches_full_backtest_after_a_failed_run(
    spark, tmp_path, lakes, monkeypatch
):
    def run(lake_dir):
        return schedule_new_days(
            spark, lake_dir, f"{tmp_path}/models", f"{tmp_path}/out", SETTINGS
        )

    def raise_connection_error(*args):
        raise ConnectionError

    initial_df = run(lakes[0])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(PublishedTable, "replace", raise_connection_error)
        run(lakes[1])
    added_df = run(lakes[1])
    outputs = OutputStore(spark, f"{tmp_path}/out")
    backtest = OutputStore(spark)

    is_new = f"zone = 'new' OR delivery_date > DATE '{FIRST_RUN_END_DATE}'"
    backtest_df = publish_candidate(
        MartInputs.read(spark, lakes[1]).mart(SETTINGS), backtest, SETTINGS
    )
    assert_same_rows(added_df, backtest_df.filter(is_new))
    assert_same_rows(outputs.read("candidate_forecast"), initial_df.union(added_df))
    audit_dfs = (store.read("training_audit") for store in (outputs, backtest))
    assert_same_rows(
        *(audit_df.filter(is_new).select(*AUDIT_COLUMNS) for audit_df in audit_dfs)
    )

    paths_before = set(tmp_path.rglob("*"))
    assert run(lakes[1]).isEmpty() and set(tmp_path.rglob("*")) == paths_before


def test_reuses_stored_model_without_refitting(spark, tmp_path, lakes):
    def run(lake_dir, settings):
        return schedule_new_days(
            spark, lake_dir, f"{tmp_path}/models", f"{tmp_path}/out", settings
        )

    def read_stored_models():
        models_df = OutputStore(spark, f"{tmp_path}/models").read("latest_models")
        return collect_sorted(models_df.filter("zone = 'old'"), "fit_date", "model")

    run(lakes[0], SETTINGS)
    models_before = read_stored_models()
    added_df = run(lakes[1], replace(SETTINGS, refit_days=99, learner=Learner(trees=1)))
    assert read_stored_models() == models_before
    assert collect_sorted(
        added_df.filter("zone = 'old'").select("fit_date").dropna().distinct()
    ) == [models_before[0][:1]]


def test_rejects_models_trained_on_different_features(spark, tmp_path, lakes):
    dirs = (f"{tmp_path}/models", f"{tmp_path}/out")
    schedule_new_days(spark, lakes[0], *dirs, SETTINGS)
    with pytest.raises(InvalidInputError, match="other features"):
        schedule_new_days(
            spark, lakes[1], *dirs, replace(SETTINGS, use_tso_forecast=False)
        )


def test_output_includes_tso_forecast_even_when_it_is_not_a_feature(spark, lakes):
    no_tso_settings = replace(
        SETTINGS, use_tso_forecast=False, learner=Learner(trees=1)
    )
    published_df = publish_candidate(
        MartInputs.read(spark, lakes[0]).mart(no_tso_settings),
        OutputStore(spark),
        no_tso_settings,
    )
    assert not published_df.dropna(subset=["tso_forecast_mw", "candidate_mw"]).isEmpty()
