"""Ridge regression with gradient-boosted trees on its residuals, fitted locally within a Spark task.

A backtest consists of thousands of independent fits of a few thousand rows each. Spark distributes the fits;
MLlib would instead launch thousands of jobs for each one, and it has no quantile loss.

This module is pickled by value and shipped to the workers, so it must not import the rest of the package.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BINS = 32
_FEATURE_SHARE = 0.2
_RIDGE_PENALTY = 0.03
# L2 regularization: added to every leaf's weight to shrink the values of leaves with few rows.
_LEAF_PENALTY = 20.0
# Quantization step for inputs, because the low-order bits of an upstream mean vary with task order.
_GRID = 2.0**-14
# Splits are near ties if their gains differ by less than this fraction of the maximum possible gain.
_TIE = 1e-9
# Cumulative-sum mask: entry (i, j) is 1 if bin i is at or below edge j.
_UP_TO = np.triu(np.ones((_BINS, _BINS)))


class Model(NamedTuple):
    """A linear model on features clipped to `bounds`, plus oblivious trees (one feature and threshold per level)."""

    bounds: np.ndarray
    slopes: np.ndarray
    level: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        prediction = self.level + (np.clip(x, *self.bounds) * self.slopes).sum(axis=1)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            prediction += leaves[
                (x[:, features] > thresholds) @ 2 ** np.arange(len(features))[::-1]
            ]
        return prediction


def _fit_ridge(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Model:
    x_range = np.ptp(x, axis=0)
    x_mean = np.average(x, axis=0, weights=weight)
    y_mean = np.average(y, weights=weight)
    scale = np.where(x_range > 0, x.std(axis=0), np.inf)
    z = (x - x_mean) / scale
    weighted = z.T * (weight / weight.sum())
    slopes = (
        np.linalg.solve(
            weighted @ z + _RIDGE_PENALTY * np.eye(len(x_range)),
            weighted @ (y - y_mean),
        )
        / scale
    )
    # The clipping bounds limit extrapolation on features that were nearly constant in training.
    return Model(
        np.array([x.min(axis=0) - x_range, x.max(axis=0) + x_range]),
        slopes,
        y_mean - x_mean @ slopes,
        (),
        (),
        (),
    )


class _BinnedSamples:
    """The concatenated binned rows of several fits, plus state reused across trees. Histograms are kept per fit."""

    def __init__(
        self, bins: Sequence[np.ndarray], weights: Sequence[np.ndarray], width: int
    ):
        self.bins = np.hstack(bins)
        self.weight = np.hstack(weights)
        self.sizes = np.array(list(map(len, weights)))
        self.fit, offsets = (
            np.arange(len(bins)).repeat(self.sizes),
            self.sizes.cumsum() - self.sizes,
        )
        self.spans = [
            slice(offset, offset + size)
            for offset, size in zip(offsets.tolist(), self.sizes.tolist())
        ]
        self._order = np.hstack(
            [
                np.argsort(fit_bins, kind="stable") + offset
                for fit_bins, offset in zip(bins, offsets)
            ]
        )

        def build_histograms(values: np.ndarray | None) -> np.ndarray:
            sums = [
                np.bincount(self.fit * _BINS + feature_bins, values, len(bins) * _BINS)
                for feature_bins in self.bins
            ]
            return np.reshape(sums, (len(self.bins), -1, _BINS))

        counts = build_histograms(None)
        self._weights = build_histograms(self.weight)
        self.filled, self.fewer_above = (
            counts > 0,
            2 * counts.cumsum(axis=2) > self.sizes[:, None],
        )
        self._starts = [
            sizes[sizes > 0].cumsum() - sizes[sizes > 0] for sizes in counts
        ]
        # Pack the weighted gradient (real) and weight (imaginary) into a complex number to sum both in one pass.
        self.pairs = 1j * self.weight
        self._index, self._repeated = (
            np.empty(width * len(self.weight), dtype) for dtype in (np.intp, complex)
        )

    def root_sums(
        self, offered: np.ndarray, weighted_gradient: np.ndarray
    ) -> np.ndarray:
        """Return the root gradient and weight histograms per fit and feature. Weights are the same for every tree."""
        sums = np.zeros((2, len(self.sizes), len(offered), _BINS))
        sums[1] = self._weights[offered].swapaxes(0, 1)
        for position, feature in enumerate(offered.tolist()):
            sorted_gradient = weighted_gradient.take(self._order[feature], mode="wrap")
            sums[0, :, position][self.filled[feature]] = np.add.reduceat(
                sorted_gradient, self._starts[feature]
            )
        return sums

    def sums(
        self, bins: np.ndarray, pairs: np.ndarray, node_ids: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Sum the gradient-weight `pairs` of a subset of rows per node, feature and bin."""
        index = self._index[: bins.size]
        repeated = self._repeated[: bins.size]
        flat_bins = (
            bins
            + np.arange(
                0, len(bins) * _BINS, _BINS, np.min_scalar_type(len(bins) * _BINS)
            )[:, None]
        )
        np.add(flat_bins, node_ids * (len(bins) * _BINS), out=index.reshape(bins.shape))
        repeated.reshape(bins.shape)[:] = pairs
        sums = np.zeros(num_nodes * len(bins) * _BINS, complex)
        np.add.at(sums, index, repeated)
        return sums.reshape(num_nodes, -1, _BINS)


def _split_gains(sums: np.ndarray) -> np.ndarray:
    """Compute the split gain at each bin edge from the gradient and weight histograms."""
    gains = 0
    for side_mask in (_UP_TO, 1 - _UP_TO):
        gradient_sum, weight_sum = (sums.reshape(-1, _BINS) @ side_mask).reshape(
            sums.shape
        )
        gradient_sum *= gradient_sum
        weight_sum += _LEAF_PENALTY
        gradient_sum /= weight_sum
        gains = np.add(gradient_sum, gains, out=gradient_sum)
    return gains


def _break_tie(sums: np.ndarray) -> tuple[int, int]:
    """Return the best feature and bin edge for one fit, using a deterministic summation order."""
    left = sums.cumsum(axis=2)
    right = left[..., -1:] - left
    gain = left.real**2 / (left.imag + _LEAF_PENALTY) + right.real**2 / (
        right.imag + _LEAF_PENALTY
    )
    return divmod(gain.sum(axis=0).argmax(), _BINS)


def _tree(
    binned: _BinnedSamples, offered: np.ndarray, gradient: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Grow one tree per fit. Return each level's feature and bin edge, the leaf values, and each row's prediction.

    The trees are oblivious: all nodes at a level share one split, chosen from the `offered` features. Histograms are
    rebuilt only for the smaller side of the split; the other side is derived by subtracting from the parent.
    """
    bins = binned.bins[offered]
    weighted_gradient = gradient * binned.weight
    pairs = binned.pairs
    pairs.real = weighted_gradient
    fit_ids = np.arange(len(binned.sizes))
    node_ids = binned.fit.copy()
    on_smaller_side = np.empty(len(weighted_gradient), bool)
    tolerance = _TIE * np.array(
        [weighted_gradient[span] @ gradient[span] for span in binned.spans]
    )
    sums = binned.root_sums(offered, weighted_gradient)
    nonempty = binned.filled[offered].swapaxes(0, 1).reshape(len(fit_ids), -1)
    node_to_leaf = np.zeros((1, len(fit_ids)), np.intp)
    splits = []
    for level in range(depth):
        gains = _split_gains(sums).reshape(-1, *nonempty.shape).sum(axis=0) * nonempty
        best_split = gains.argmax(axis=1)
        near_best = gains >= (gains[fit_ids, best_split] - tolerance)[:, None]
        feature, edge = np.divmod(best_split, _BINS)
        # Rounding in these gains depends on the other fits in the batch, so break near ties on per-fit histograms.
        for tied_fit in np.flatnonzero(near_best.sum(axis=1) > 1):
            tied_features, span = (
                np.unique(np.flatnonzero(near_best[tied_fit]) // _BINS),
                binned.spans[tied_fit],
            )
            fit_sums = binned.sums(
                bins[tied_features, span],
                pairs[span],
                node_to_leaf.take(node_ids[span]),
                2**level,
            )
            best_index, edge[tied_fit] = _break_tie(fit_sums)
            feature[tied_fit] = tied_features[best_index]
        splits.append((offered[feature], edge))
        right_is_smaller = binned.fewer_above[offered[feature], fit_ids, edge]
        for span, split_feature, split_edge, use_right in zip(
            binned.spans, feature.tolist(), edge.tolist(), right_is_smaller.tolist()
        ):
            (np.greater if use_right else np.less_equal)(
                bins[split_feature, span], split_edge, out=on_smaller_side[span]
            )
        rows = np.flatnonzero(on_smaller_side)
        parent_ids = node_ids.take(rows)
        if level + 1 < depth:
            smaller_sums = binned.sums(
                bins.take(rows, axis=1, mode="wrap"),
                pairs.take(rows),
                parent_ids,
                node_to_leaf.size,
            )
            child_sums = np.empty((2, 2, *smaller_sums.shape))
            child_sums[0, 1], child_sums[1, 1] = smaller_sums.real, smaller_sums.imag
            np.subtract(sums, child_sums[:, 1], out=child_sums[:, 0])
            sums = child_sums.reshape(2, -1, *smaller_sums.shape[1:])
        node_ids[rows] = parent_ids + node_to_leaf.size
        node_to_leaf = np.concatenate(
            [2 * node_to_leaf + ~right_is_smaller, 2 * node_to_leaf + right_is_smaller]
        )
    totals = np.zeros(node_to_leaf.size, complex)
    leaves = np.empty((len(fit_ids), 2**depth))
    np.add.at(totals, node_ids, pairs)
    node_values = totals.real / (totals.imag + _LEAF_PENALTY)
    leaves[fit_ids, node_to_leaf] = node_values.reshape(node_to_leaf.shape)
    return (
        *np.transpose(splits, (1, 2, 0)),
        leaves,
        node_values.take(node_ids, mode="wrap"),
    )


def _start(
    x: np.ndarray, y: np.ndarray, weight: np.ndarray, tau: float | None
) -> tuple:
    """Initialize a fit. Return the ridge model, its residuals, each feature's edges and bins, the weights and tau."""
    base_model = _fit_ridge(x, y, weight)
    residual = y - base_model.predict(x)
    shift = (
        0.0
        if tau is None
        else np.quantile(residual, tau, weights=weight, method="inverted_cdf")
    )
    edges = np.vstack(
        [
            np.quantile(x, np.arange(1, _BINS) / _BINS, axis=0),
            np.full(x.shape[1], np.inf),
        ]
    )
    bins = np.array(
        [np.searchsorted(edges[:, j], x[:, j]) for j in range(x.shape[1])], np.uint8
    )
    return (
        base_model._replace(level=base_model.level + shift),
        residual - shift,
        edges,
        bins,
        weight,
        tau,
    )


def fit_batch(
    samples: Iterable[tuple], trees: int, rate: float, depth: int, seed: int
) -> list[Model]:
    """Fit one model per (x, y, weight, tau) sample, as `fit` does. Each model is independent of the other samples.

    With only a few thousand rows, NumPy call overhead dominates, so tree building is vectorized across the fits.
    """
    base_models, residuals, edges, bins, weights, taus = zip(
        *(_start(*sample) for sample in samples)
    )
    rng = np.random.default_rng(seed)
    num_features = len(bins[0])
    fitted_trees = []
    features_per_tree = min(num_features, max(8, int(num_features * _FEATURE_SHARE)))
    binned = _BinnedSamples(bins, weights, features_per_tree)
    residual = np.hstack(residuals)
    edges = np.array(edges)
    quantile_fits = [
        (span, tau) for span, tau in zip(binned.spans, taus) if tau is not None
    ]
    for _ in range(trees):
        gradient = residual.copy()
        for span, tau in quantile_fits:
            # The pinball gradient depends only on the residual's sign; scale it to megawatts by the mean absolute residual.
            fit_residual = residual[span]
            scale = np.add.reduce(np.abs(fit_residual)) / len(fit_residual)
            np.array([tau * 2 * scale, (tau - 1) * 2 * scale]).take(
                fit_residual < 0, out=gradient[span], mode="wrap"
            )
        features, edge, leaves, predictions = _tree(
            binned, rng.permutation(num_features)[:features_per_tree], gradient, depth
        )
        residual -= rate * predictions
        fitted_trees.append(
            (
                features,
                edges[np.arange(len(base_models))[:, None], edge, features],
                rate * leaves,
            )
        )
    return [
        Model(
            *base_model[:3],
            *(
                np.array([tree[field][fit_id] for tree in fitted_trees])
                for field in range(3)
            ),
        )
        for fit_id, base_model in enumerate(base_models)
    ]


def fit(
    x: np.ndarray,
    y: np.ndarray,
    weight: np.ndarray,
    tau: float | None,
    trees: int,
    rate: float,
    depth: int,
    seed: int,
) -> Model:
    """Fit a model for the mean of `y` or, if `tau` is given, for that quantile using pinball loss."""
    return fit_batch([(x, y, weight, tau)], trees, rate, depth, seed)[0]


def _quantize(values):
    return np.rint(values / _GRID) * _GRID


def _to_feature_matrix(rows: pa.Table, columns: Sequence[int]) -> np.ndarray:
    values = rows["inputs"].combine_chunks().flatten().to_numpy().astype(float)
    return _quantize(values.reshape(len(rows), -1)[:, columns])


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows: int
) -> Iterator[list[pa.Table]]:
    """Yield lists of complete groups from batches sorted by `keys`, buffering roughly `rows` rows at a time."""

    def split_groups(table: pa.Table) -> list[pa.Table]:
        indexed = table.select(keys).append_column(
            "row", pa.array(np.arange(len(table)))
        )
        offsets = sorted(
            indexed.group_by(keys, use_threads=False)
            .aggregate([("row", "min")])["row_min"]
            .to_pylist()
        )
        return [table[start:end] for start, end in pairwise([*offsets, len(table)])]

    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            *complete_groups, last_group = split_groups(pa.Table.from_batches(buffer))
            buffer = last_group.to_batches()
            yield complete_groups
    if buffer:
        yield split_groups(pa.Table.from_batches(buffer))


def fit_models(
    training_sets: Sequence[pa.Table],
    *,
    columns: Sequence[int],
    weighted: bool,
    **options,
) -> list[bytes]:
    """Return one serialized model per training set, fitted for its `tau` on the selected `columns` of its `inputs`.

    The result does not depend on row order.
    """

    def to_sample(table: pa.Table) -> tuple:
        table = table.sort_by("valid_time_utc")
        y = table["actual_mw"].to_numpy()
        tau = table["tau"][0].as_py()
        weight = (
            _quantize(table["weight"].fill_null(1.0).to_numpy())
            if weighted
            else np.ones_like(y)
        )
        return _to_feature_matrix(table, columns), y, weight, tau and _quantize(tau)

    def serialize(model: Model) -> bytes:
        np.savez(buffer := io.BytesIO(), **model._asdict())
        return buffer.getvalue()

    return (
        list(map(serialize, fit_batch(map(to_sample, training_sets), **options)))
        if training_sets
        else []
    )


def predict_rows(model: bytes, rows: pa.Table, columns: Sequence[int]) -> pa.Array:
    """Predict `rows` with a serialized model from `fit_models`."""
    predictions = (
        Model(**np.load(io.BytesIO(model))).predict(_to_feature_matrix(rows, columns))
        if len(rows)
        else []
    )
    return pa.array(predictions, pa.float64())
