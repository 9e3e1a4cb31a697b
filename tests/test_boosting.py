"""Tests for the gradient boosting learner, evaluated on held-out rows."""

import tracemalloc

import numpy as np
import pytest

from gridtally.operators import boosting
from gridtally.operators.boosting import fit

BOOSTING_OPTIONS = {"trees": 300, "rate": 0.06, "depth": 3, "seed": 0}


def fit_predict(x, y, weight, x_test, tau, **options):
    return fit(x, y, weight, tau, **options).predict(x_test)


@pytest.fixture
def random():
    return np.random.default_rng(1)


def test_trees_learn_nonlinear_relationship(random):
    x = random.uniform(0, 30, (3000, 4))
    y = 1000 * np.clip(x[:, 0] / 12, 0, 1) ** 3 * (x[:, 0] < 25) + random.normal(
        0, 20, 3000
    )

    def compute_mae(**overrides):
        return np.abs(
            fit_predict(
                x[:2000],
                y[:2000],
                np.ones(2000),
                x[2000:],
                None,
                **BOOSTING_OPTIONS | overrides,
            )
            - y[2000:]
        ).mean()

    assert compute_mae() < 50 < 250 < compute_mae(trees=0)


@pytest.mark.parametrize("tau", [0.1, 0.5, 0.85])
def test_quantiles_are_calibrated_under_heteroscedastic_noise(random, tau):
    x = random.uniform(0, 1, (8000, 3))
    y = 500 * x[:, 0] + random.normal(0, 1, 8000) * np.where(x[:, 1] > 0.5, 80, 15)
    is_below = y[4000:] < fit_predict(
        x[:4000], y[:4000], np.ones(4000), x[4000:], tau, **BOOSTING_OPTIONS
    )
    is_noisy = x[4000:, 1] > 0.5
    assert (is_below[is_noisy].mean(), is_below[~is_noisy].mean()) == pytest.approx(
        (tau, tau), abs=0.05
    )


def test_predicts_weighted_mean_of_conflicting_targets():
    x = np.full((200, 2), 0.1)
    y = np.tile([0.0, 100.0], 100)
    assert fit_predict(
        x, y, np.tile([0.2, 1.8], 100), x[:1], None, **BOOSTING_OPTIONS
    ) == pytest.approx([90])


@pytest.mark.parametrize("tau", [None, 0.3])
def test_predictions_are_finite_with_single_training_row_and_extreme_inputs(tau):
    predicted = fit_predict(
        np.ones((1, 2)),
        np.array([7.0]),
        np.ones(1),
        np.array([[1e12, -1e12]]),
        tau,
        **BOOSTING_OPTIONS,
    )
    assert predicted == pytest.approx([7])


def test_prediction_is_independent_of_other_rows_in_batch(random):
    x = random.normal(size=(400, 12))
    y = random.normal(size=300)
    batch_pred, single_pred = (
        fit_predict(x[:300], y, np.ones(300), x_test, 0.4, **BOOSTING_OPTIONS)
        for x_test in (x[300:], x[300:301])
    )
    assert batch_pred[0] == single_pred[0]


def test_tree_peak_memory_is_below_size_of_sampled_features(random, monkeypatch):
    build_tree, peaks = boosting._tree, []

    def build_tree_with_tracing(*args):
        tracemalloc.start()
        tree = build_tree(*args)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        return tree

    monkeypatch.setattr(boosting, "_tree", build_tree_with_tracing)
    x = random.normal(size=(10_000, 100))
    features_per_tree = 20
    fit(x, x[:, 0] ** 2, np.ones(len(x)), None, **BOOSTING_OPTIONS | {"trees": 3})
    assert max(peaks) < x[:, :features_per_tree].nbytes
