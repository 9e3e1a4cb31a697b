"""Align two tokenizations of a batch of texts with a vectorized two-pointer merge, and summarize the alignment."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridtally.llm.byte_tokens import TokenBatch
from gridtally.llm.ragged import (
    pack_binary_array,
    ranges,
    run_start_mask,
    unpack_binary_array,
)

# Longer texts are split into parallel lanes, so the iteration count does not grow with the longest text in a batch.
_TOKENS_PER_LANE = 125
# The separator after an id, in order: same tokenization, other tokenization, next group, end of text.
_SEPARATORS = (",", "|", ";", "")


class TokenLinks(NamedTuple):
    """Token indices `a` and `b` of each overlapping pair, in text order. `cut` marks pairs that end at one offset."""

    a: np.ndarray
    b: np.ndarray
    cut: np.ndarray


def merge_in_lockstep(first: TokenBatch, second: TokenBatch) -> TokenLinks:
    """Align all texts at once. Each step links every lane's two current tokens and advances whichever ends first."""
    lane_counts = -(-np.diff(first.offsets) // _TOKENS_PER_LANE)
    a_starts = (
        np.repeat(first.offsets[:-1], lane_counts)
        + ranges(0, lane_counts) * _TOKENS_PER_LANE
    )
    b_starts = np.searchsorted(
        second.ends, first.ends[a_starts - 1] * (a_starts > 0), side="right"
    )
    state = np.array([a_starts, b_starts, np.append(a_starts, len(first.ids))[1:]])
    # The sum of the two pointers increases with every step, so it gives each link a unique slot in text order.
    a_indices = np.full(len(first.ids) + len(second.ids), -1, np.int32)
    is_boundary = np.zeros(len(a_indices), bool)
    while state.size:
        a, b, stop = state
        slot = a + b
        a_end = first.ends.take(a)
        b_end = second.ends.take(b)
        a_indices[slot], is_boundary[slot] = a, a_end == b_end
        a += a_end <= b_end
        b += b_end <= a_end
        if (finished := a == stop).any():
            state = state.compress(~finished, axis=1)
    used_slots = np.flatnonzero(a_indices >= 0)
    return TokenLinks(
        a_indices[used_slots],
        used_slots - a_indices[used_slots],
        is_boundary[used_slots],
    )


def build_id_labels(vocab_size: int) -> pa.Array:
    """Build the lookup table for `format_groups`: every id below `vocab_size` in decimal, with each separator."""
    ids = pa.array(np.repeat(np.arange(vocab_size), len(_SEPARATORS))).cast(pa.string())
    return pc.binary_join_element_wise(ids, pa.array(_SEPARATORS * vocab_size), "")


def format_groups(
    first: TokenBatch, second: TokenBatch, links: TokenLinks, labels: pa.Array
) -> pa.Array:
    """Format each text's aligned token groups as `a1,a2|b1;a3|b2,b3`."""
    last_a = links.a[links.cut]
    last_b = links.b[links.cut]
    a_labels = first.ids * len(_SEPARATORS)
    b_labels = second.ids * len(_SEPARATORS)
    a_labels[last_a] += 1
    b_labels[last_b] += 2
    b_labels[second.offsets[1:][np.diff(second.offsets) > 0] - 1] += 1
    # Interleave by group: each group's tokens from `first`, followed by its tokens from `second`.
    interleaved = np.empty(len(a_labels) + len(b_labels), np.int32)
    a_sizes = np.diff(last_a, prepend=-1)
    b_sizes = np.diff(last_b, prepend=-1)
    interleaved[np.arange(len(a_labels)) + np.repeat(last_b + 1 - b_sizes, a_sizes)] = (
        a_labels
    )
    interleaved[np.arange(len(b_labels)) + np.repeat(last_a + 1, b_sizes)] = b_labels
    offsets, characters = unpack_binary_array(labels.take(interleaved), np.uint8)
    return pack_binary_array(offsets[first.offsets + second.offsets], characters).view(
        pa.string()
    )


def count_pair_codes(
    codes: np.ndarray, link_offsets: np.ndarray, num_codes: int
) -> tuple[np.ndarray, ...]:
    """Count each text's link `codes`, which must be below `num_codes`. Return offsets, distinct codes and counts."""
    bases = np.arange(len(link_offsets)) * num_codes
    keys = np.sort(np.repeat(bases[:-1], np.diff(link_offsets)) + codes)
    run_starts = np.flatnonzero(run_start_mask(keys))
    offsets = np.searchsorted(run_starts, link_offsets)
    return (
        offsets,
        keys[run_starts] - np.repeat(bases[:-1], np.diff(offsets)),
        np.diff(run_starts, append=len(keys)),
    )
