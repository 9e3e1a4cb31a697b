"""Token ids from a `tokenizers` file, with each distinct word of a batch encoded once.

A lower-casing BPE with word ends, such as CLIP's, encodes every word on its own. Its plain words, which are
Latin-1 letters and perhaps closing marks, are merged in arrays. All other words go through the library.
"""

import json
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from gridtally.llm.merging import MergeTable
from gridtally.llm.ragged import lengths_to_offsets, ranges, unpack_binary_array

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
# Its ids come out right word by word only with such a tokenizer.
_PROBE_TEXT = f" It's  a\tTest, of 12 34\r\nWORDS. . .\x0b\x0cnew York 's ΟΔΟΣ e ́ {_LETTERS}{_PUNCTUATION}\n\n"
_DELIMITER = "\x01"
_WORDS_PER_CALL = 128


class BatchEncoder:
    """Gives the ids of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._read_merges() and np.array_equal(
            self._ids(_PROBE_TEXT), next(self._encode_by_word(pa.array([_PROBE_TEXT])))
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text. A tokenizer that cannot be applied word by word gets the texts whole."""
        return (
            self._encode_by_word(texts)
            if self._by_word
            else (self._ids(text.as_py()) for text in texts)
        )

    def _read_merges(self) -> bool:
        """Prepare the arrays, unless this is no byte-level BPE with word ends or has added tokens among its words."""
        definition = json.loads(self._tokenizer.to_str())
        vocabulary = definition["model"]["vocab"]
        suffix = definition["model"].get("end_of_word_suffix")
        characters = _LETTERS + _PUNCTUATION + _DELIMITER
        ((spelt, _),) = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str(characters)
        if not suffix or not all(
            byte in vocabulary and byte + suffix in vocabulary for byte in spelt
        ):
            return False
        self._inner_symbol, self._last_symbol = np.zeros((2, 256), "<u4")
        for symbols, ending in ((self._inner_symbol, ""), (self._last_symbol, suffix)):
            symbols[list(characters.encode())] = [
                vocabulary[byte + ending] for byte in spelt
            ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right], rank)
            for rank, (left, right) in enumerate(definition["model"]["merges"])
        ]
        self._merges = MergeTable(merges, max(vocabulary.values()) + 1)
        return all(
            token["content"][0] in "<[" and " " not in token["content"]
            for token in definition["added_tokens"]
        )

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids, starts, lengths = self._word_ids(words.dictionary)
        entries = words.indices.to_numpy()
        for first, last in pairwise(split.offsets.to_pylist()):
            yield ids.take(
                ranges(
                    starts.take(entries[first:last]), lengths.take(entries[first:last])
                )
            )

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """All ids, and where those of each word start and how many they are."""
        plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        others = words.filter(~plain).to_pylist()
        calls = (
            others[first : first + _WORDS_PER_CALL]
            for first in range(0, len(others), _WORDS_PER_CALL)
        )
        ids, lengths = map(
            np.concatenate,
            zip(self._merged_ids(words.filter(plain)), *map(self._library_ids, calls)),
        )
        place = np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1
        return ids, lengths_to_offsets(lengths)[place], lengths[place]

    def _merged_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A plain word is one pre-token, and its closing marks another."""
        offsets, data = unpack_binary_array(pc.utf8_lower(words), np.uint8)
        cut = np.diff(
            np.isin(data, list(_PUNCTUATION.encode())), prepend=False, append=False
        )
        cut[offsets] = True
        symbols = np.where(
            cut[1:], self._last_symbol.take(data), self._inner_symbol.take(data)
        )
        cuts = np.flatnonzero(cut)
        ids, lengths = self._merges.merge(symbols, cuts)
        return ids, np.diff(lengths_to_offsets(lengths)[np.searchsorted(cuts, offsets)])

    def _library_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """A call costs more than a word, so words go in together, unless one holds the divider itself."""
        ids = self._ids(f" {_DELIMITER} ".join([*words, ""]))
        dividers = np.flatnonzero(ids == self._last_symbol[ord(_DELIMITER)])
        if len(dividers) == len(words):
            return np.delete(ids, dividers), np.diff(dividers, prepend=-1) - 1
        each = [self._ids(word) for word in words]
        return np.concatenate(each), np.array([len(part) for part in each])

    def _ids(self, text: str) -> np.ndarray:
        # A task has one core; the library's own threads would only spin beside the other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            "<u4",
        )
