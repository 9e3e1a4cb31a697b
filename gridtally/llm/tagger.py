"""A character-level BiLSTM-CRF span tagger, small enough to run inference over an entire corpus.

Arrays have shape (time, direction, unit, window), so each time step is vectorised across windows and both
directions. Tag 0 is the outside tag (not in any span), and tag k marks a span of the k-th kind.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from gridtally.llm import crf
from gridtally.llm.optimiser import Adam
from gridtally.llm.ragged import lengths_to_offsets, ranges, run_start_mask

_EMBEDDING, _HIDDEN = 7, 8
# Each window scores `_CORE` characters, with `_MARGIN` characters of context on each side that overlap its neighbours.
_CORE, _MARGIN = 256, 32
_WINDOW_BATCH_SIZE = 512
_TRAINING_WINDOW, _TRAINING_BATCH = 72, 48
_TRANSITION_LIMIT = 1.0

# Text is encoded as lower-case ASCII, with `?` replacing all other characters. Only the digits that start trunk
# codes, years and timestamps (0-2) get their own symbols; the rest share one.
_VOCAB_SIZE = 128
_DIGIT_NORMALIZATION_TABLE = bytes.maketrans(b"3456789", b"3" * 7)
_PADDING = b"\n"


class Span(NamedTuple):
    """A labelled character range from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


class Weights(NamedTuple):
    """Model parameters. `gates` maps hidden state, embedding and bias to the input, forget, output and cell gates."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def random(
        cls, num_tags: int, rng: np.random.Generator, dtype: type = np.float32
    ) -> "Weights":
        """Initialise random weights with a positive forget-gate bias and an output bias towards the outside tag."""
        shapes = (
            (_EMBEDDING, _VOCAB_SIZE),
            (2, 4 * _HIDDEN, _HIDDEN + _EMBEDDING + 1),
            (2, num_tags, _HIDDEN),
        )
        embedding, gates, output = (
            rng.normal(0, scale, shape) for scale, shape in zip((0.7, 0.2, 0.2), shapes)
        )
        gates[:, _HIDDEN : 2 * _HIDDEN, -1] = 0.7
        params = (embedding, gates, output, 2 * np.eye(num_tags, 1), np.eye(num_tags))
        return cls(*(param.astype(dtype) for param in params))


@dataclass(frozen=True)
class SpanTagger:
    """A trained BiLSTM-CRF and the span kinds it predicts."""

    kinds: tuple[str, ...]
    weights: Weights

    @classmethod
    def fit(
        cls, examples: Sequence[Example], steps: int = 900, seed: int = 0
    ) -> "SpanTagger":
        """Train on texts with labelled spans.

        Half of each batch is sampled around spans, a third around digits outside any span (hard negatives),
        and the rest uniformly at random.
        """
        kinds = tuple(sorted({kind for _, spans in examples for kind, _, _ in spans}))
        rng = np.random.default_rng(seed)
        weights = Weights.random(len(kinds) + 1, rng)
        symbols, tags, span_centres = _build_training_stream(examples, kinds)
        hard_negatives = np.append(
            np.flatnonzero(np.isin(symbols, list(b"0123")) & (tags == 0)), 0
        )
        optimiser = Adam(weights, rate=0.03, steps=steps)
        for _ in range(steps if kinds else 0):
            pools = (span_centres, 2), (hard_negatives, 3), (len(symbols), 6)
            anchors = np.concatenate(
                [
                    rng.choice(pool, _TRAINING_BATCH // divisor)
                    for pool, divisor in pools
                ]
            )
            starts = anchors - rng.integers(
                _TRAINING_WINDOW // 3, 2 * _TRAINING_WINDOW // 3, len(anchors)
            )
            positions = (starts + np.arange(_TRAINING_WINDOW)[:, None]) % len(symbols)
            _, gradients = loss_and_gradients(
                weights, symbols[positions], tags[positions]
            )
            grad_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients)
            )
            optimiser.step(
                [gradient / max(grad_norm, _TRAINING_BATCH) for gradient in gradients]
            )
            weights.transitions.clip(
                -_TRANSITION_LIMIT, _TRANSITION_LIMIT, out=weights.transitions
            )
        return cls(kinds, weights)

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text. Scores come from overlapping windows; the Viterbi path covers the whole text."""
        spans: list[list[Span]] = [[] for _ in texts]
        lengths = np.array([len(text) for text in texts], np.int64)
        if not self.kinds or not lengths.any():
            return spans
        padding = _PADDING * (_CORE + _MARGIN)
        stream = np.frombuffer(padding.join([b"", *map(_encode, texts), b""]), np.uint8)
        text_starts = lengths_to_offsets(lengths + len(padding))[:-1] + len(padding)
        positions, scores = (
            np.concatenate(parts)
            for parts in zip(*self._doubtful(stream, text_starts, lengths))
        )
        is_segment_start = run_start_mask(positions - np.arange(len(positions)))
        tags = crf.viterbi_decode(
            scores, np.flatnonzero(is_segment_start), self.weights.transitions
        )

        run_starts = np.flatnonzero(is_segment_start | run_start_mask(tags))
        span_lengths = np.diff(run_starts, append=len(tags))[tags[run_starts] > 0]
        run_starts = run_starts[tags[run_starts] > 0]
        rows = np.searchsorted(text_starts, positions[run_starts], side="right") - 1
        span_starts = positions[run_starts] - text_starts[rows]
        for row, tag, start, length in np.column_stack(
            [rows, tags[run_starts], span_starts, span_lengths]
        ).tolist():
            spans[row].append(Span(self.kinds[tag - 1], start, start + length))
        return spans

    def _doubtful(
        self, stream: np.ndarray, text_starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the positions and scores of candidate characters, pruning those tagged 0 on every optimal path."""
        window_counts = -(-lengths // _CORE)
        window_starts = (
            np.repeat(text_starts, window_counts) + ranges(0, window_counts) * _CORE
        )
        text_ends = np.repeat(text_starts + lengths, window_counts)
        max_gain = crf.max_transition_gain(self.weights.transitions)
        for batch_start in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            symbols = stream[
                np.arange(-_MARGIN, _CORE + _MARGIN)[:, None] + window_starts[batch]
            ]
            scores = _compute_tag_scores(self.weights, symbols, margin=_MARGIN)
            window, t = np.divmod(
                np.flatnonzero(
                    (scores[:, 1:].max(axis=1) + max_gain >= scores[:, 0]).T
                ),
                _CORE,
            )
            positions = window_starts[batch][window] + t
            in_bounds = positions < text_ends[batch][window]
            yield positions[in_bounds], scores[t[in_bounds], :, window[in_bounds]]


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Compute the loss on tagged windows and its gradients, using backpropagation through time.

    The loss is the CRF negative log-likelihood plus an auxiliary per-character one. The auxiliary term makes the
    model confident in the outside tag without relying on transitions, so most of a corpus skips Viterbi decoding.
    """
    cache: list[tuple[np.ndarray, ...]] = []
    scores = _compute_tag_scores(weights, symbols, cache)
    inputs, gates, cells = (np.array(activations) for activations in zip(*cache))
    loss, grad_scores, grad_transitions = crf.loss_and_gradients(
        scores, tags, weights.transitions
    )
    aux_loss, aux_grad_scores = crf.independent_loss(scores, tags)
    loss = loss + aux_loss
    grad_scores = grad_scores + aux_grad_scores

    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    tanh_cells = np.tanh(cells)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    grad_direction_scores = np.stack([grad_scores, grad_scores[::-1]], axis=1)
    grad_outputs = weights.output.mT @ grad_direction_scores
    dhidden_dcell = output_gate * (1 - tanh_cells**2)
    grad_gates = np.concatenate(
        [candidate, prev_cells, tanh_cells, input_gate * (1 - candidate**2)], axis=2
    )
    grad_gates[:, :, : 3 * _HIDDEN] *= (
        2 * gates[:, :, : 3 * _HIDDEN] * (1 - gates[:, :, : 3 * _HIDDEN])
    )
    grad_inputs = np.empty_like(inputs)
    grad_cell = 0
    grad_recurrent = 0
    for t in reversed(range(len(symbols))):
        grad_hidden = grad_outputs[t] + grad_recurrent
        grad_cell = grad_cell + grad_hidden * dhidden_dcell[t]
        grad_gates[t] *= np.concatenate(
            [grad_cell, grad_cell, grad_hidden, grad_cell], axis=1
        )
        grad_inputs[t] = weights.gates.mT @ grad_gates[t]
        grad_recurrent = grad_inputs[t, :, :_HIDDEN]
        grad_cell = grad_cell * forget_gate[t]

    grad_embeddings = (grad_inputs[:, 0] + grad_inputs[::-1, 1])[
        :, _HIDDEN:-1
    ].swapaxes(0, 1)
    return loss, Weights(
        np.array(
            [
                np.bincount(symbols.ravel(), grad.ravel(), _VOCAB_SIZE)
                for grad in grad_embeddings
            ],
            scores.dtype,
        ),
        (grad_gates @ inputs.mT).sum(axis=0),
        (grad_direction_scores @ (output_gate * tanh_cells).mT).sum(axis=0),
        grad_scores.sum(axis=(0, 2))[:, None],
        grad_transitions,
    )


def _compute_tag_scores(
    weights: Weights, symbols: np.ndarray, cache: list | None = None, margin: int = 0
) -> np.ndarray:
    """Run the forward pass, mapping symbols (time, window) to tag scores (time, tag, window).

    If given, `cache` collects the activations needed for backpropagation. The `margin` symbols at each end are
    context only and are not scored, so each direction stops before the opposite margin.
    """
    steps, num_windows = symbols.shape
    dtype = weights.gates.dtype
    inputs = np.zeros((2, _HIDDEN + _EMBEDDING + 1, num_windows), dtype)
    hidden = inputs[:, :_HIDDEN]
    cell = np.zeros((2, _HIDDEN, num_windows), dtype)
    gates = np.empty((2, 4 * _HIDDEN, num_windows), dtype)
    sigmoids, (input_gate, forget_gate, output_gate, candidate) = gates[
        :, : 3 * _HIDDEN
    ], np.split(gates, 4, axis=1)
    buffer = np.empty_like(cell)
    scores = np.full((steps, len(weights.bias), num_windows), weights.bias)
    embeddings = (
        np.c_[weights.embedding.T, np.ones(_VOCAB_SIZE, dtype)]
        .copy()
        .take(symbols, axis=0)
        .mT
    )
    for t in range(steps - margin):
        inputs[0, _HIDDEN:], inputs[1, _HIDDEN:] = embeddings[t], embeddings[-1 - t]
        np.tanh(np.matmul(weights.gates, inputs, out=gates), out=gates)
        sigmoids += 1
        sigmoids *= 0.5
        cell *= forget_gate
        cell += np.multiply(input_gate, candidate, out=buffer)
        if cache is not None:
            cache.append((inputs.copy(), gates.copy(), cell.copy()))
        np.multiply(output_gate, np.tanh(cell, out=buffer), out=hidden)
        if t >= margin:
            forward, backward = weights.output @ hidden
            scores[t] += forward
            scores[-1 - t] += backward
    return scores[margin : steps - margin]


def _encode(text: str) -> bytes:
    return text.encode("ascii", "replace").lower().translate(_DIGIT_NORMALIZATION_TABLE)


def _build_training_stream(
    examples: Sequence[Example], kinds: tuple[str, ...]
) -> tuple[np.ndarray, ...]:
    """Concatenate all examples and return their symbols, their tags and the centre position of each span."""
    symbols = np.frombuffer(
        b"".join(_encode(text) + _PADDING for text, _ in examples), np.uint8
    )
    tags = np.zeros(len(symbols), np.uint8)
    span_centres = []
    offset = 0
    for text, spans in examples:
        for kind, start, end in spans:
            if not 0 <= start < end <= len(text):
                raise ValueError(
                    f"the span {start}:{end} is not within its text of {len(text)} characters"
                )
            tags[offset + start : offset + end] = kinds.index(kind) + 1
            span_centres.append(offset + (start + end) // 2)
        offset += len(text) + len(_PADDING)
    return symbols, tags, np.array(span_centres)
