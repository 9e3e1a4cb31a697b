"""Check the walk-forward plan against a row-by-row reference implementation on series with gaps."""

from datetime import date, timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gridtally import Settings
from gridtally.functions.market_time import interval_deadline
from gridtally.operators.walk_forward import (
    feature_days,
    planned_fits,
    training_history,
    walk_forward_plan,
)
from tests.support import HOUR, at, collect_sorted, make_series_df, times

FOLD_SIZE_COLUMNS = (
    "delivery_date",
    "cutoff_utc",
    "n_train",
    "train_days",
    "max_train_valid_time_utc",
    "eligible",
    "predicted",
)


def features(spark, rows, settings):
    deadline = interval_deadline(col("valid_time_utc"), col("delivery_date"), settings)
    return make_series_df(spark, "complete boolean, actual_mw double", rows).withColumn(
        "gate_closure_utc", deadline
    )


def compute_expected_fold_sizes(rows, settings):
    usable_rows = [row for row in rows if row.complete and row.actual_mw is not None]
    train_window = timedelta(days=settings.train_window_days or 10_000)
    for day, group in groupby(rows, lambda row: row.delivery_date):
        day_rows = list(group)
        cutoff = day_rows[0].gate_closure_utc - settings.publication_lag
        train_date_by_ts = {
            row.valid_time_utc: row.delivery_date
            for row in usable_rows
            if cutoff - train_window < row.valid_time_utc <= cutoff
        }
        eligible = len(set(train_date_by_ts.values())) >= settings.min_train_days
        predicted = eligible and any(row.complete for row in day_rows)
        yield day, cutoff, len(train_date_by_ts), len(
            set(train_date_by_ts.values())
        ), max(train_date_by_ts, default=None), eligible, predicted


@pytest.mark.parametrize(
    "settings",
    [
        Settings(min_train_days=5, train_window_days=5, refit_days=4),
        Settings(min_train_days=8, train_window_days=None, refit_days=7),
        Settings(min_train_days=1, train_window_days=1, refit_days=1),
        Settings(
            horizon="day_ahead",
            min_train_days=4,
            train_window_days=6,
            publication_lag=30 * HOUR,
        ),
    ],
)
def test_training_folds_match_reference(spark, settings):
    rng = Random(11)
    timestamps = [
        ts
        for ts in times("2026-10-05 07:00", 24 * 50)
        if ts.day not in (12, 13, 29) and rng.random() < 0.8
    ]
    rows = [
        (ts, ts.day != 20 and rng.random() < 0.9, rng.choice([None, 1, 1, 1]))
        for ts in timestamps
    ]
    features_df = features(spark, rows, settings)
    plan_df = walk_forward_plan(feature_days(features_df), settings)
    assert collect_sorted(plan_df, *FOLD_SIZE_COLUMNS) == list(
        compute_expected_fold_sizes(features_df.collect(), settings)
    )

    folds_df = (
        training_history(features_df, planned_fits(plan_df))
        .groupBy("fit_date")
        .agg(count("*"), F.max("valid_time_utc"))
    )
    assert (
        collect_sorted(folds_df)
        == collect_sorted(
            plan_df.filter("refit"), "fit_date", "n_train", "max_train_valid_time_utc"
        )
        != []
    )


def test_refit_interval_is_measured_from_last_fit(spark):
    settings = Settings(min_train_days=1, train_window_days=None)
    offsets = (-1, 0, 1, 29, 35, 36, 60, 64, 65, 66)
    features_df = features(
        spark,
        [(at("2026-01-01 12:00") + timedelta(days=days), True, 1) for days in offsets],
        settings,
    )
    plan_rows = collect_sorted(
        walk_forward_plan(feature_days(features_df), settings),
        "delivery_date",
        "fit_date",
        "refit",
        "abstained_for",
    )
    assert [
        fit_date and (fit_date - date(2026, 1, 1)).days
        for _, fit_date, _, _ in plan_rows
    ] == [None, 0, 0, 0, 35, 35, 35, 35, 65, 65]
    assert [
        (day - date(2026, 1, 1)).days for day, _, refit, _ in plan_rows if refit
    ] == [0, 35, 65]
    assert [reason for *_, reason in plan_rows] == ["too little history"] + [None] * 9
