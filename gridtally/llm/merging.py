"""Vectorized byte-pair encoding (BPE) merges over a batch of pre-tokens.

The pre-tokens are stored in one ragged array. In each step, every pre-token merges its lowest-ranked pair (the
leftmost on a tie), and those with no mergeable pair leave the active set.

One merge per step is quadratic in a pre-token's length, so long pre-tokens are split into overlapping windows.
The result is still exact: a token sequence is the correct encoding if every adjacent pair is also adjacent in the
encoding of some text, and windows are only joined at a token that both produce at the same position.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from gridtally.llm.ragged import iter_balanced_slices, lengths_to_offsets, ranges

_NO_MERGE = (1 << 30) - 1
_PLACE_BITS = 32
_SYMBOLS_PER_ARRAY = 1 << 17
_WINDOW, _FIRST_WINDOWS = 512, 16


class MergeTable:
    """BPE merge rules, given as (left, right, merged, rank) tuples over symbol ids below `width`."""

    def __init__(self, merges: Sequence[tuple[int, int, int, float]], width: int):
        left, right, merged, rank = map(np.array, zip(*merges))
        self._width = width
        self._pairs = pd.Index(left * width + right)
        # Looking up an unknown pair returns -1, which selects the sentinel entry appended here.
        self._merged = np.append(merged, 0)
        self._rank = np.append(np.unique(rank, return_inverse=True)[1], _NO_MERGE)
        self._symbols_in = np.ones(width, np.int64)
        while (
            self._symbols_in[merged]
            < (pair_lengths := self._symbols_in[left] + self._symbols_in[right])
        ).any():
            np.maximum.at(self._symbols_in, merged, pair_lengths)
        self._window = max(_WINDOW, 4 * int(self._symbols_in.max()))

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to non-empty pre-tokens. Return the token ids and the token count of each pre-token."""
        lengths = np.diff(offsets)
        fits = lengths <= self._window
        short_ids, lengths[fits] = self._merge_windows(
            symbols, offsets[:-1][fits], lengths[fits]
        )
        long_ids = [
            self._joined(symbols[offsets[row] : offsets[row + 1]], self._window)
            for row in np.flatnonzero(~fits)
        ]
        lengths[~fits] = [len(ids) for ids in long_ids]
        insert_positions = np.repeat(np.cumsum(lengths * fits)[~fits], lengths[~fits])
        return (
            np.insert(
                short_ids, insert_positions, np.concatenate([short_ids[:0], *long_ids])
            ),
            lengths,
        )

    def _merge_windows(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Apply the merges to windows of symbols, which may overlap. Return the token ids and the count per window."""
        buffer = symbols[ranges(starts, lengths)]
        offsets = lengths_to_offsets(lengths)[:-1]
        counts = lengths.copy()
        for chunk in iter_balanced_slices(lengths, _SYMBOLS_PER_ARRAY):
            counts[chunk] = self._merge_in_step(buffer, offsets[chunk], lengths[chunk])
        return buffer[ranges(offsets, counts)], counts

    def _joined(self, symbols: np.ndarray, window: int) -> np.ndarray:
        """Return the token ids of a pre-token spanning several windows. Tokens are packed as position * width + symbol.

        If two windows share no token, as when they split a repeated run at misaligned offsets, windowing restarts at
        a token of the earlier one. If that also fails, the windows are too small and their size is doubled.
        """
        finalized = []
        pending = None
        origin = 0
        end = 0
        batch_size = _FIRST_WINDOWS
        overlap = window // 4
        while end < len(symbols):
            starts = np.arange(origin, len(symbols) - overlap, window - overlap)[
                :batch_size
            ]
            token_ids, counts = self._merge_windows(
                symbols, starts, np.minimum(window, len(symbols) - starts)
            )
            batch_size *= 2
            for start, window_ids in zip(
                starts.tolist(), np.split(token_ids, np.cumsum(counts))
            ):
                tokens = (
                    start + lengths_to_offsets(self._symbols_in[window_ids])[:-1]
                ) * self._width + window_ids
                pending = tokens if pending is None else pending
                if not len(shared := np.intersect1d(pending, tokens)):
                    if start == origin:
                        return self._joined(symbols, 2 * window)
                    batch_size = 2
                    break
                finalized.append(pending[pending < shared[0]])
                pending = tokens[tokens >= shared[0]]
                end = start + window
            origin = (
                int(pending[pending // self._width <= end - overlap][-1]) // self._width
            )
        return np.concatenate([*finalized, pending]) % self._width

    def _merge_in_step(
        self, buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge each pre-token in place, writing its token ids at its start in `buffer`. Return the token counts."""
        symbols = buffer[ranges(starts, lengths)].astype(np.int64)
        rows = np.arange(len(starts))
        counts = lengths.copy()
        while len(rows):
            offsets = lengths_to_offsets(lengths)
            pair_idx = np.append(
                self._pairs.get_indexer(symbols[:-1] * self._width + symbols[1:]), -1
            )
            pair_idx[offsets[1:] - 1] = -1
            # Pack the position into the low bits so that the minimum is the leftmost pair with the lowest rank.
            best = np.minimum.reduceat(
                self._rank[pair_idx] << _PLACE_BITS | np.arange(len(pair_idx)),
                offsets[:-1],
            )
            has_merge = best >> _PLACE_BITS != _NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            finished_rows = rows[~has_merge]
            counts[finished_rows] = lengths[~has_merge]
            buffer[ranges(starts[finished_rows], counts[finished_rows])] = symbols[
                ~is_active
            ]

            positions = best[has_merge] & ((1 << _PLACE_BITS) - 1)
            symbols[positions] = self._merged[pair_idx[positions]]
            is_active[positions + 1] = False
            symbols = symbols[is_active]
            lengths = lengths[has_merge] - 1
            rows = rows[has_merge]
        return counts
