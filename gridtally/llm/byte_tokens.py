"""Byte-exact tokenizers, with a cache so that each distinct word is encoded only once.

Every text is prefixed with a space. A word boundary is a space that follows a visible character, and a
tokenizer is supported only if none of its tokens spans a word boundary.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridtally.llm.merging import MergeTable
from gridtally.llm.ragged import (
    MEGABYTE,
    iter_balanced_slices,
    lengths_to_offsets,
    pack_binary_array,
    ranges,
    iter_text_slices,
    unpack_binary_array,
)

_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 24 * MEGABYTE
# Prepended to every tokenizer call so that the first word is encoded as it would be mid-text.
_DUMMY_PREFIX = " a"
_CROSS_WORD_PATTERN = re.compile(rb"(?:[!-~]|[\xc3-\xdf][\x80-\xbf]) ")
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^ [A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"


class TokenBatch(NamedTuple):
    """Flattened token `ids` for a batch of texts, with per-text `offsets` and each token's end byte offset in `ends`."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


class ByteTokenizer(ABC):
    """Base class that wraps a tokenizer model and maps each token id to its bytes."""

    def __init__(self, token_bytes: list[bytes]):
        self.spellings = token_bytes
        self.lengths = np.array([len(token) for token in token_bytes], np.int32)
        self._lead_tokens = len(self._encode(_DUMMY_PREFIX))
        if (
            any(map(_CROSS_WORD_PATTERN.search, token_bytes))
            or self._spell(b" Two words.") is None
        ):
            raise ValueError(
                "the tokens must spell out a text's bytes, and none may reach from one word into the next"
            )

    @staticmethod
    def load(path: str) -> "ByteTokenizer":
        """Load a byte-level `tokenizers` file (`.json`) or a SentencePiece model that adds a prefix space."""
        return (
            _ByteLevelEncoder(path)
            if path.endswith(".json")
            else _SentencePieceEncoder(path)
        )

    def encode_words(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word offsets. Words that don't round-trip get no tokens."""
        raw_bytes = data.tobytes()
        byte_offsets = offsets.tolist()
        lengths = np.diff(offsets)
        ids = []
        # Batch words to amortize call overhead. Only the end of a text (e.g. trailing whitespace) could merge
        # with the next word, so force a split there.
        forced_splits = (
            np.flatnonzero(~_visible_char_end_mask(data)[offsets[1:] - 1]) + 1
        )
        batch_bounds = np.unique(
            np.r_[0 : len(lengths) : _WORDS_PER_CALL, forced_splits, len(lengths)]
        ).tolist()
        for start, end in pairwise(batch_bounds):
            if batch_ids := self._spell(
                raw_bytes[byte_offsets[start] : byte_offsets[end]]
            ):
                ids += batch_ids
                continue
            for word_idx in range(start, end):
                word_ids = (
                    self._spell(
                        raw_bytes[byte_offsets[word_idx] : byte_offsets[word_idx + 1]]
                    )
                    or []
                )
                ids += word_ids
                lengths[word_idx] *= bool(word_ids)
        ids = np.array(ids, np.int32)
        return ids, np.searchsorted(
            lengths_to_offsets(self.lengths[ids]), lengths_to_offsets(lengths)
        )

    def _spell(self, words: bytes) -> list[int] | None:
        ids = self._encode(_DUMMY_PREFIX + words.decode())[self._lead_tokens :]
        return (
            ids
            if b"".join([self.spellings[token_id] for token_id in ids]) == words
            else None
        )

    @abstractmethod
    def _encode(self, text: str) -> list[int]:
        """Encode a space-prefixed text into token ids, without special tokens."""


class _ByteLevelEncoder(ByteTokenizer):
    """Byte-level tokenizer with a vectorized BPE fast path, used only when it gives identical results.

    The fast path handles plain words: Latin-1 letters with optional trailing punctuation.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # The vocabulary maps visible Latin-1 bytes to themselves and all other bytes to code points from U+0100 up.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        to_latin1 = dict(enumerate(remapped_bytes, 256))
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        super().__init__(
            [
                token.translate(to_latin1).encode("latin-1", "replace")
                for token in tokens
            ]
        )
        byte_to_id = {
            token[0]: token_id
            for token_id, token in enumerate(self.spellings)
            if len(token) == 1
        }
        self._symbols = np.array(
            [byte_to_id.get(byte, -1) for byte in range(256)], np.int32
        )
        self._merges = self._read_merges() if len(byte_to_id) == 256 else None

    def encode_words(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._merges is None:
            return super().encode_words(offsets, data)
        words = pack_binary_array(offsets, data).view(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_ids, plain_offsets = self._merge_plain(
            *unpack_binary_array(words.filter(is_plain), np.uint8)
        )
        other_ids, other_offsets = super().encode_words(
            *unpack_binary_array(words.filter(~is_plain), np.uint8)
        )
        counts = np.empty(len(words), np.int64)
        ids = np.empty(len(plain_ids) + len(other_ids), np.int32)
        counts[is_plain], counts[~is_plain] = np.diff(plain_offsets), np.diff(
            other_offsets
        )
        is_plain_token = np.repeat(is_plain, counts)
        ids[is_plain_token], ids[~is_plain_token] = plain_ids, other_ids
        return ids, lengths_to_offsets(counts)

    def _read_merges(self) -> MergeTable | None:
        """Return the merge table, or None unless ids depend only on standard byte-level splitting and merge ranks."""
        config = json.loads(self._tokenizer.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = (
            model["type"],
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
        ) == ("BPE", "ByteLevel", True)
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        added_tokens = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        if (
            not is_standard
            or config["normalizer"]
            or added_tokens
            or any(map(model.get, unsupported_options))
        ):
            return None
        vocab = model["vocab"]
        ranked_merges = enumerate(model["merges"])
        merges = [
            (vocab[left], vocab[right], vocab[left + right], rank)
            for rank, (left, right) in ranked_merges
        ]
        return MergeTable(merges, len(self.spellings)) if merges else None

    def _merge_plain(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to plain words. The space and letters form one pre-token, and trailing punctuation another."""
        is_boundary = np.diff(
            np.isin(data, list(_PUNCTUATION.encode())), prepend=False, append=False
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, counts = self._merges.merge(self._symbols.take(data), boundaries)
        return ids, lengths_to_offsets(counts)[np.searchsorted(boundaries, offsets)]

    def _encode(self, text: str) -> list[int]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # This setting is lost when the tokenizer is serialized to a worker.
        self._tokenizer.encode_special_tokens = True
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class _SentencePieceEncoder(ByteTokenizer):
    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)

        def id_to_bytes(token_id: int) -> bytes:
            piece = model.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        super().__init__(
            [id_to_bytes(token_id) for token_id in range(model.get_piece_size())]
        )

    def _encode(self, text: str) -> list[int]:
        return self._model.encode(text[1:])


class WordCache:
    """Per-task cache of token ids by word, so that only cache misses are sent to the tokenizers.

    `encoded` holds each tokenizer's `encode_words` output for all cached words. Once the cache exceeds `max_bytes`,
    words that the next batch doesn't use are evicted. Eviction affects performance, not results.
    """

    def __init__(
        self, tokenizers: Sequence[ByteTokenizer], max_bytes: int = _MAX_CACHE_BYTES
    ):
        self.tokenizers = tokenizers
        self._max_bytes = max_bytes
        self._words = pack_binary_array(np.zeros(1, np.int64), np.zeros(0, np.uint8))
        self.encoded = [
            (np.zeros(0, np.int32), np.zeros(1, np.int64)) for _ in tokenizers
        ]

    @property
    def nbytes(self) -> int:
        """Size of the cached words and token ids in bytes."""
        return self._words.nbytes + sum(
            ids.nbytes + offsets.nbytes for ids, offsets in self.encoded
        )

    def learn(self, words: pa.Array) -> np.ndarray:
        """Encode any uncached `words`, which must be distinct, and return each word's index in `encoded`."""
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(batch_indices >= 0)
        should_evict = self.nbytes > self._max_bytes
        if should_evict:
            self._keep_only(hits)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[hits]] = (
            np.arange(len(hits)) if should_evict else hits
        )
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._add(words.take(misses))
        return cache_indices

    def _keep_only(self, indices: np.ndarray) -> None:
        self._words = self._words.take(indices)
        for i, (ids, offsets) in enumerate(self.encoded):
            lengths = np.diff(offsets)[indices]
            self.encoded[i] = ids[
                ranges(offsets[indices], lengths)
            ], lengths_to_offsets(lengths)

    def _add(self, words: pa.Array) -> None:
        self._words = pa.concat_arrays([self._words, words])
        for i, (ids, offsets) in enumerate(self.encoded):
            new_ids, new_offsets = self.tokenizers[i].encode_words(
                *unpack_binary_array(words, np.uint8)
            )
            self.encoded[i] = np.append(ids, new_ids), np.append(
                offsets, len(ids) + new_offsets[1:]
            )


def encode_with_tokenizers(
    texts: pa.Array, cache: WordCache
) -> Iterator[list[TokenBatch]]:
    """Yield one `TokenBatch` per tokenizer for each consecutive slice of `texts`.

    A text gets no tokens from any tokenizer if it is null or empty, or if it fails to round-trip in one of them.
    """
    for _, chunk in iter_text_slices(texts, 8 * MEGABYTE):
        space, empty = (pa.scalar(text, chunk.type) for text in (" ", ""))
        text_offsets, data = unpack_binary_array(
            pc.binary_join_element_wise(space, chunk, empty), np.uint8
        )
        is_boundary = np.r_[
            True, _visible_char_end_mask(data)[:-1] & (data[1:] == ord(" ")), True
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary_array(word_offsets, data).dictionary_encode()
        text_word_offsets = np.searchsorted(word_offsets, text_offsets)
        cache_indices = cache.learn(words.dictionary).take(words.indices.to_numpy())
        token_counts = [np.diff(offsets) for _, offsets in cache.encoded]
        is_lossless = np.logical_and.reduceat(
            np.all(token_counts, axis=0)[cache_indices], text_word_offsets[:-1]
        )
        word_mask = np.repeat(
            is_lossless & (np.diff(text_offsets) > 1), np.diff(text_word_offsets)
        )

        for row_slice in iter_balanced_slices(np.diff(text_offsets), MEGABYTE // 2):
            bounds = text_word_offsets[row_slice.start : row_slice.stop + 1]
            token_batches = []
            word_slice = slice(bounds[0], bounds[-1])
            for tokenizer, (cached_ids, offsets), counts in zip(
                cache.tokenizers, cache.encoded, token_counts
            ):
                lengths = counts.take(cache_indices[word_slice]) * word_mask[word_slice]
                ids = cached_ids.take(
                    ranges(offsets.take(cache_indices[word_slice]), lengths)
                )
                ends = np.cumsum(tokenizer.lengths.take(ids), dtype=np.int32)
                token_batches.append(
                    TokenBatch(
                        ids, lengths_to_offsets(lengths)[bounds - bounds[0]], ends
                    )
                )
            yield token_batches


def _visible_char_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that end a visible ASCII character or one in U+00C0 to U+07FF (never whitespace)."""
    return (data > ord(" ")) & (data <= ord("~")) | np.r_[
        False, (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    ]
