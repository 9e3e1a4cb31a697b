"""Batched training produces the same models as fitting each one individually."""

import numpy as np
import pyarrow as pa
import pytest

from gridtally.operators import boosting

BOOSTING_OPTIONS = {"trees": 40, "rate": 0.06, "depth": 3, "seed": 0}


def sample(num_rows, tau):
    """Generate a training set whose first features are rank-correlated or constant, so that split gains tie."""
    rng = np.random.default_rng(num_rows)
    x = rng.normal(size=(num_rows, 12))
    x[:, 1], x[:, 2], x[:, 3] = np.clip(x[:, 0], -1, 1) ** 3, x[:, 0] > 0, 1
    return (
        x,
        50 * x[:, 0] ** 2 + rng.normal(size=num_rows),
        rng.uniform(0.05, 2, num_rows),
        tau,
    )


def test_batch_fit_matches_individual_fits_even_with_a_nan_target():
    samples = [
        sample(700, 0.3),
        sample(1, None),
        sample(90, 0.5),
        sample(40, 0.8),
        sample(500, None),
    ]
    samples[2][1][0] = np.nan
    for batch_model, training_set in zip(
        boosting.fit_batch(samples, **BOOSTING_OPTIONS), samples, strict=True
    ):
        np.testing.assert_equal(
            tuple(batch_model), tuple(boosting.fit(*training_set, **BOOSTING_OPTIONS))
        )


def test_every_split_matches_brute_force_optimum():
    x, y, weight, _ = sample(300, None)
    x = x[:, :6]
    model = boosting.fit(x, y, weight, None, **BOOSTING_OPTIONS | {"trees": 1})
    weighted_residual, leaf = weight * (
        y - model._replace(features=()).predict(x)
    ), np.zeros(len(y), int)

    def gain(feature, threshold):
        split = 2 * leaf + (x[:, feature] > threshold)
        return (
            np.bincount(split, weighted_residual) ** 2
            / (np.bincount(split, weight) + boosting._LEAF_PENALTY)
        ).sum()

    bin_edges = np.quantile(x, np.arange(1, 32) / 32, axis=0)
    for feature, threshold in zip(model.features[0], model.thresholds[0], strict=True):
        assert gain(feature, threshold) == max(
            gain(j, edge) for j in range(6) for edge in bin_edges[:, j]
        )
        leaf = 2 * leaf + (x[:, feature] > threshold)


@pytest.mark.parametrize("rows", [1, 5, 100])
def test_groups_are_not_split_across_batches(rows):
    keys = [[None] * 4, [0.1], [0.2] * 11, [0.3] * 2]
    batches = pa.table({"tau": sum(keys, [])}).to_batches(max_chunksize=3)
    group_batches = boosting.iter_complete_groups(batches, ["tau"], rows)
    assert [
        group["tau"].to_pylist() for groups in group_batches for group in groups
    ] == keys
