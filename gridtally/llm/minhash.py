"""Shingle sets, MinHash signatures, and posting-list merging within a single block of documents."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from gridtally.llm.ragged import (
    lengths_to_offsets,
    ranges,
    run_start_mask,
    iter_text_slices,
)
from gridtally.llm.words import GOLDEN_RATIO_64, WHITESPACE, mix64, split_words

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHash:
    """Links texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`.

    Signatures of length `coordinates` select the candidate pairs. The false negative rate is at most `miss_rate`
    for a pair exactly at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-5

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(
                "need shingle_words >= 1, 0 < min_percent <= 100 and enough coordinates for the miss rate"
            )

    @cached_property
    def min_matches(self) -> int:
        """The highest signature match threshold whose false negative rate stays within `miss_rate`."""
        n, p = self.coordinates, self.min_percent / 100
        cdf = accumulate(
            comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            for matches in range(n)
        )
        return sum(probability <= self.miss_rate for probability in cdf)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return mix64(
            np.arange(1, self.coordinates + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ) | np.uint64(1)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes: one if it is too short, none if it has no words."""
        padding = self.shingle_words - 1
        for _, chunk in iter_text_slices(texts):
            words = split_words(chunk, WHITESPACE)
            padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
            shingles = np.zeros(len(padded) - padding, np.uint64)
            for offset in range(self.shingle_words):
                shingles *= GOLDEN_RATIO_64
                shingles += padded[offset : offset + len(shingles)]
            shingles = mix64(shingles)
            sizes = np.maximum(words.counts - padding, words.counts > 0)
            for start, size in zip(
                lengths_to_offsets(words.counts + padding).tolist(), sizes.tolist()
            ):
                sorted_shingles = np.sort(shingles[start : start + size])
                yield sorted_shingles[run_start_mask(sorted_shingles)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: one key per coordinate, encoding both the coordinate and its minimum hash."""
        minima = np.full(self.coordinates, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = np.multiply.outer(
                self._multipliers, shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(minima, permuted.min(axis=1), out=minima)
        return (minima ^ self._multipliers).view(np.int64)

    def link(
        self,
        labels: Sequence[int],
        prefixes: Sequence[list],
        owned: Sequence[list],
        shingle_sets: Sequence[np.ndarray],
    ) -> np.ndarray:
        """Assign linked documents their smallest label. Documents that share a label are treated as already linked.

        Each document merges the short posting lists of its prefix, and the documents first seen in an `owned` list
        become its candidates. Long lists are skipped; their collisions are counted from the candidates' signatures.
        Candidates that reach `min_matches` are verified against the full shingle sets, most collisions first, unless
        they are already connected.
        """
        labels = np.array(labels)
        block = _ShingleBlock(shingle_sets, self.min_percent)
        signatures = np.zeros((len(shingle_sets), self.coordinates), np.int32)
        postings: dict[int, int] = defaultdict(int)
        for doc in block.possible_partners().tolist():
            signatures[doc], seen_bitmap, candidate_bitmap = (
                self.signature(shingle_sets[doc]),
                0,
                0,
            )
            for key, is_owned in zip(prefixes[doc], owned[doc]):
                if is_owned:
                    candidate_bitmap |= postings[key] & ~seen_bitmap
                seen_bitmap |= postings[key]
                postings[key] |= 1 << doc
            candidates = block.within_reach(doc, _decode_bitmap(candidate_bitmap))
            collisions = np.count_nonzero(
                signatures[candidates] == signatures[doc], axis=1
            )
            candidates = candidates[
                np.argsort(-collisions)[
                    : np.count_nonzero(collisions >= self.min_matches)
                ]
            ]
            batch_size = 1
            while len(candidates := candidates[labels[candidates] != labels[doc]]):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
                linked_labels = np.append(
                    labels[batch[block.similar(doc, batch)]], labels[doc]
                )
                labels[np.isin(labels, linked_labels, kind="sort")] = (
                    linked_labels.min()
                )
        return labels


def _decode_bitmap(bitmap: int) -> np.ndarray:
    """Return the document indices in a posting list stored as a bitmap, with one bit per document in the block."""
    packed = np.frombuffer(
        bitmap.to_bytes(bitmap.bit_length() // 8 + 1, "little"), np.uint8
    )
    return np.flatnonzero(np.unpackbits(packed, bitorder="little"))


class _ShingleBlock:
    """The shingle sets of a block, dictionary-encoded so that set intersection is a table lookup."""

    def __init__(self, shingle_sets: Sequence[np.ndarray], min_percent: int):
        self._min_percent = min_percent
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._offsets = lengths_to_offsets(self._sizes)
        _, self._shingles, self._holders = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        self._marked = np.zeros(len(self._holders), bool)
        # A set's overlap with all other sets combined bounds any pairwise overlap, and thus the size of any match.
        max_overlap = np.add.reduceat(
            (self._holders > 1)[self._shingles], self._offsets[:-1], dtype=np.int64
        )
        can_match = 100 * max_overlap >= min_percent * self._sizes
        self._largest = (
            (100 + min_percent) * max_overlap // min_percent - self._sizes
        ) * can_match

    def possible_partners(self) -> np.ndarray:
        """Return the documents that could have a link, based on the size bounds alone."""
        return np.flatnonzero(
            (self._sizes.min() <= self._largest) & (self._sizes <= self._largest.max())
        )

    def within_reach(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose set size allows a link with `doc`."""
        return candidates[
            (self._sizes[candidates] <= self._largest[doc])
            & (self._sizes[doc] <= self._largest[candidates])
        ]

    def similar(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates whose Jaccard similarity with `doc` meets the threshold."""
        doc_shingles = self._shingles[self._offsets[doc] : self._offsets[doc + 1]]
        sizes = self._sizes[candidates]
        self._marked[doc_shingles] = True
        hits = self._marked[self._shingles[ranges(self._offsets[candidates], sizes)]]
        self._marked[doc_shingles] = False
        overlap = np.add.reduceat(hits, lengths_to_offsets(sizes)[:-1], dtype=np.int64)
        return 100 * overlap >= self._min_percent * (
            len(doc_shingles) + sizes - overlap
        )
