"""Positional inverted index segments with phrase search."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from gridtally.llm.ragged import (
    iter_balanced_slices,
    lengths_to_offsets,
    ranges,
    run_start_mask,
)

_POSITION_BITS = 32
_MISSING_POSITION = 1 << 31
_CANDIDATE_BATCH_SIZE = 1 << 19


class Phrases:
    """The items' distinct sliding windows (n-grams), as rows of indices into `terms`. Short windows are padded with -1."""

    def __init__(
        self, item_ids: Sequence[str | None], items: Sequence[np.ndarray], width: int
    ):
        self.item_ids = list(item_ids)
        self.terms, term_indices = np.unique(np.concatenate(items), return_inverse=True)
        item_lengths = np.array([len(item) for item in items])
        window_counts = np.maximum(item_lengths - width + 1, 1)
        item_indices = np.repeat(np.arange(len(items)), window_counts)
        positions = ranges(lengths_to_offsets(item_lengths)[:-1], window_counts)[
            :, None
        ] + np.arange(width)
        windows = np.where(
            np.arange(width) < item_lengths[item_indices, None],
            term_indices.take(positions, mode="clip"),
            -1,
        )
        window_item_pairs = np.unique(
            np.column_stack([windows, item_indices]).astype(np.int32), axis=0
        )
        self.windows, self.owner_counts = np.unique(
            window_item_pairs[:, :-1], axis=0, return_counts=True
        )
        self.owners, self.owner_offsets = window_item_pairs[:, -1].astype(
            np.int64
        ), lengths_to_offsets(self.owner_counts)


class Postings(NamedTuple):
    """Sorted term hashes, their frequencies, and their ascending position lists concatenated in term order."""

    terms: np.ndarray
    counts: np.ndarray
    positions: np.ndarray

    @classmethod
    def invert(cls, word_hashes: np.ndarray) -> "Postings":
        """Build postings from a sequence of word hashes."""
        order = np.argsort(word_hashes)
        sorted_hashes = word_hashes[order]
        is_new_term = run_start_mask(sorted_hashes)
        positions = np.sort(np.cumsum(is_new_term) << _POSITION_BITS | order).astype(
            np.uint32
        )
        return cls(
            sorted_hashes[is_new_term],
            np.diff(np.flatnonzero(is_new_term), append=len(word_hashes)).astype(
                np.uint32
            ),
            positions,
        )

    @classmethod
    def from_bytes(cls, terms: bytes, counts: bytes, positions: bytes) -> "Postings":
        """Deserialise stored postings."""
        return cls(
            np.frombuffer(terms, np.uint64),
            *(np.frombuffer(buffer, np.uint32) for buffer in (counts, positions))
        )


class IndexSegment:
    """Postings for consecutive documents, with word positions numbered continuously across documents."""

    def __init__(self, postings: Postings, word_counts: np.ndarray):
        self._postings = postings
        self._counts = postings.counts.astype(np.int64)
        self._list_offsets = lengths_to_offsets(self._counts)
        self._doc_offsets = lengths_to_offsets(word_counts)
        term_keys = np.repeat(
            np.arange(len(self._counts)) << _POSITION_BITS, self._counts
        )
        self._entries = np.append(
            term_keys | postings.positions, np.iinfo(np.int64).max
        )

    def search(self, phrases: Phrases, slack: int) -> tuple[np.ndarray, ...]:
        """Return the document, item, start and end of each span matching an item's windows, as per-document word offsets."""
        spans = [np.zeros((3, 0), np.int64)]
        for window, start, end in self._occurrences(phrases, slack):
            item_counts = phrases.owner_counts[window]
            for chunk in iter_balanced_slices(item_counts, _CANDIDATE_BATCH_SIZE):
                item = phrases.owners[
                    ranges(phrases.owner_offsets[window[chunk]], item_counts[chunk])
                ]
                spans.append(
                    _merge_overlaps(
                        item,
                        *(
                            np.repeat(bound[chunk], item_counts[chunk])
                            for bound in (start, end)
                        )
                    )
                )
        item, start, end = _merge_overlaps(*np.hstack(spans))
        doc = np.searchsorted(self._doc_offsets, start, side="right") - 1
        return doc, item, start - self._doc_offsets[doc], end - self._doc_offsets[doc]

    def _occurrences(
        self, phrases: Phrases, slack: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the window, start and end of every match. Candidate starts come from each window's rarest term."""
        if not len(self._counts):
            return
        term_ids = np.searchsorted(self._postings.terms, phrases.terms).clip(
            max=len(self._counts) - 1
        )
        frequency = np.append(
            (self._postings.terms[term_ids] == phrases.terms) * self._counts[term_ids],
            _MISSING_POSITION,
        )
        candidate_windows = np.flatnonzero((frequency > 0)[phrases.windows].all(axis=1))
        window_terms = np.append(term_ids, -1)[phrases.windows[candidate_windows]]
        rarity_order = np.argsort(frequency[phrases.windows[candidate_windows]], axis=1)
        rarest_terms = window_terms[np.arange(len(window_terms)), rarity_order[:, 0]]
        for chunk in iter_balanced_slices(
            self._counts[rarest_terms] * (slack + 1), _CANDIDATE_BATCH_SIZE
        ):
            list_lengths = self._counts[rarest_terms[chunk]]
            window = np.repeat(np.arange(chunk.start, chunk.stop), list_lengths)
            start = (
                self._postings.positions[
                    ranges(self._list_offsets[rarest_terms[chunk]], list_lengths)
                ]
                - rarity_order[window, 0]
            )
            window = np.repeat(window, slack + 1)
            start = (start[:, None] - np.arange(slack + 1)).ravel()
            window, start = self._intersect(
                window[start >= 0], start[start >= 0], window_terms, rarity_order, slack
            )
            end = self._ends(window_terms[window], start)
            max_end = (
                start + np.count_nonzero(window_terms[window] >= 0, axis=1) + slack
            )
            in_bounds = end <= np.minimum(
                max_end,
                self._doc_offsets[
                    np.searchsorted(self._doc_offsets, start, side="right")
                ],
            )
            yield candidate_windows[window[in_bounds]], start[in_bounds], end[in_bounds]

    def _intersect(
        self,
        window: np.ndarray,
        start: np.ndarray,
        window_terms: np.ndarray,
        rarity_order: np.ndarray,
        slack: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Intersect candidate starts with the remaining posting lists, rarest first, each shifted by its term's offset."""
        for rank in range(1, window_terms.shape[1]):
            offset = rarity_order[window, rank]
            term = window_terms[window, offset]
            is_match = (term < 0) | (
                self._next(term, start + offset) <= start + offset + slack
            )
            window, start = window[is_match], start[is_match]
        starts_with_first_term = self._next(window_terms[window, 0], start) == start
        return window[starts_with_first_term], start[starts_with_first_term]

    def _ends(self, window_terms: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return exclusive end positions, greedily matching each term at its first occurrence after the previous term."""
        end = start
        for term in window_terms.T:
            end = np.where(term < 0, end, self._next(term, end) + 1)
        return end

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the first occurrence of each term at or after the given position."""
        base = term.clip(min=0) << _POSITION_BITS
        return np.minimum(
            self._entries[np.searchsorted(self._entries, base + position)] - base,
            _MISSING_POSITION,
        )


def _merge_overlaps(item: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    order = np.argsort(item << _POSITION_BITS | start)
    item = item[order]
    start = start[order]
    end = end[order]
    running_max_end = np.maximum.accumulate(item << _POSITION_BITS | end)
    group_starts = np.flatnonzero(
        (item << _POSITION_BITS | start) >= np.append(0, running_max_end)[:-1]
    )
    return np.array(
        [
            item[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        ]
    )
