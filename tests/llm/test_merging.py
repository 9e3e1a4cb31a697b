"""Test vectorized BPE merging against a sequential reference, using synthetic merge tables and tiny windows."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from gridtally.llm import merging
from gridtally.llm.ragged import lengths_to_offsets


def apply_merges_sequentially(text, ranks):
    tokens = list(text)
    while candidates := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(tokens))
        if a + b in ranks
    ]:
        pos = min(candidates)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
    return tokens


def assert_merges_match_reference(texts, alphabet, ranks):
    vocab = {token: token_id for token_id, token in enumerate([*alphabet, *ranks])}
    splits = [
        (token[:pos], token[pos:]) for token in ranks for pos in range(1, len(token))
    ]
    merges = [
        (vocab[a], vocab[b], vocab[a + b], ranks[a + b])
        for a, b in splits
        if a in vocab and b in vocab
    ]
    symbols = np.array([vocab[char] for char in "".join(texts)], np.uint16)
    offsets = lengths_to_offsets([*map(len, texts)])
    merged_ids, counts = merging.MergeTable(merges, len(vocab)).merge(symbols, offsets)
    expected = [apply_merges_sequentially(text, ranks) for text in texts]
    assert (merged_ids.tolist(), counts.tolist()) == (
        [vocab[t] for tokens in expected for t in tokens],
        [*map(len, expected)],
    )


@pytest.fixture(autouse=True)
def tiny_windows(monkeypatch):
    monkeypatch.setattr(merging, "_WINDOW", 8)


@pytest.mark.parametrize("seed", range(30))
def test_windowed_merge_matches_reference_with_random_and_tied_ranks(seed):
    rng = Random(seed)
    tokens = [
        "".join(chars)
        for length in (2, 3, 4, 5)
        for chars in product("ab", repeat=length)
    ]
    ranks = {token: rng.randrange(8) for token in ["aa", *rng.sample(tokens, 30)]}
    texts = [
        "".join(rng.choices("ab", k=length)) for length in (1, 19, 20, 21, 5, 300, 2)
    ]
    assert_merges_match_reference(
        [*texts, "a" * 200, "b" + "a" * 201 + "b", "aab" * 70], "ab", ranks
    )


@pytest.mark.parametrize("size", [60, 61])
def test_long_range_merge_dependency_widens_windows(size):
    alphabet = "".join(map(chr, range(65, 65 + size)))
    assert_merges_match_reference(
        [alphabet], alphabet, {a + b: -ord(a) for a, b in pairwise(alphabet)}
    )
