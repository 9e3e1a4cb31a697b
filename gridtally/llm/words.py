"""Vectorised word tokenization and hashing for batches of texts, without allocating a Python object per word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridtally.llm.ragged import lengths_to_offsets, ranges, unpack_binary_array

# Alternative sets of word separator bytes. Non-ASCII characters are never separators.
WHITESPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Word offsets and hashes for a batch of texts. `data` holds the texts in UTF-8, each followed by a newline."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def stems(self, prefix_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than `prefix_bytes` and their prefix hashes.

        The hashes are bitwise inverted so that a prefix does not collide with an identical full word.
        """
        long_indices = np.flatnonzero(self.ends - self.starts > prefix_bytes)
        return long_indices, ~_hash_spans(
            self.data.tobytes().lower(),
            self.starts[long_indices],
            self.starts[long_indices] + prefix_bytes,
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_sequences(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each sequence of 64-bit integers. Sequences must be non-empty."""
    positions = ranges(1, lengths).view(np.uint64)
    return np.add.reduceat(
        mix64(values + positions * GOLDEN_RATIO_64), lengths_to_offsets(lengths)[:-1]
    )


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split non-null texts into words, and compute a 64-bit hash of each word after ASCII lower-casing."""
    newline, empty_string = (pa.scalar(text, texts.type) for text in ("\n", ""))
    text_starts, data = unpack_binary_array(
        pc.binary_join_element_wise(texts, empty_string, newline), np.uint8
    )
    raw_bytes = data.tobytes()
    is_word_byte = np.frombuffer(
        raw_bytes.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    hashes = _hash_spans(raw_bytes.lower(), starts, ends)
    return TokenizedTexts(
        data, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts)
    )


def _hash_spans(raw_bytes: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte chunks, so that most words need only one read."""
    uint64_view = np.ndarray(
        len(raw_bytes) + 1, "<u8", raw_bytes + bytes(8), strides=(1,)
    )
    lengths = ends - starts
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_indices = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_indices] - 1) // 8
    chunk_starts = np.repeat(starts[long_indices], num_extra_chunks) + 8 * ranges(
        1, num_extra_chunks
    )
    chunks = (
        uint64_view[chunk_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(
                np.repeat(ends[long_indices], num_extra_chunks) - chunk_starts, 8
            )
        ]
    )
    hashes[long_indices] += hash_sequences(chunks, num_extra_chunks)
    return hashes
