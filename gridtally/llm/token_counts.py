"""Count SentencePiece BPE tokens by applying merges in rank order across a batch's deduplicated pre-tokens."""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from gridtally.llm.merging import MergeTable
from gridtally.llm.ragged import (
    MEGABYTE,
    to_code_points,
    lengths_to_offsets,
    pack_binary_array,
    iter_text_slices,
    unpack_binary_array,
)
from gridtally.llm.workers import map_texts

_PROBE_TEXT = (
    "  Unbelievably, 1234 thermodynamicists'\n naïve   résumés <s>\t漢字 \U0001f9ff\U0001f9fe"
    + " " * 40
)


class PieceCounter:
    """Counts tokens using the merge table of a BPE model with byte fallback.

    Symbols are piece ids, followed by four extra symbols for out-of-vocabulary characters of one to four
    bytes. The extra symbols never merge and count as one token per byte.
    """

    def __init__(self, model_path: str):
        self._model = model = SentencePieceProcessor(model_file=model_path)
        vocab_size = model.get_piece_size()
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(i): i
            for i in range(vocab_size)
            if not any(check(i) for check in reserved_checks)
        }
        self._dtype = np.min_scalar_type(vocab_size + 4)
        self._tokens_of = np.r_[np.ones(vocab_size, np.int64), 1:5]

        characters = sorted(piece for piece in vocab if len(piece) == 1)
        continuation_bytes = np.searchsorted(
            [0x80, 0x800, 0x10000], np.arange(sys.maxunicode + 1), side="right"
        )
        self._letter_of = (len(characters) + continuation_bytes).astype(self._dtype)
        self._letter_of[[ord(character) for character in characters]] = np.arange(
            len(characters)
        )
        self._symbol_of_letter = np.array(
            [*map(vocab.get, characters), *range(vocab_size, vocab_size + 4)],
            self._dtype,
        )
        bigrams = {left + right for piece in vocab for left, right in pairwise(piece)}
        self._adjacent_letters = self._letter_of[
            to_code_points("".join(bigrams))
        ].reshape(-1, 2)

        merges = [
            (
                vocab[piece[:split_index]],
                vocab[piece[split_index:]],
                piece_id,
                -model.get_score(piece_id),
            )
            for piece, piece_id in vocab.items()
            for split_index in range(1, len(piece))
            if piece[:split_index] in vocab and piece[split_index:] in vocab
        ]
        self._merges = MergeTable(merges, vocab_size + 4)
        if self.count([_PROBE_TEXT])[0] != len(model.encode(_PROBE_TEXT)):
            raise ValueError(f"{model_path} is not a BPE model with byte fallback")

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        normalised = [self._model.normalize(text) for text in texts]
        text_offsets = lengths_to_offsets([len(text) for text in normalised])
        char_ids = np.concatenate(
            [self._letter_of[to_code_points(text)] for text in normalised]
        )
        boundaries = self._pre_token_offsets(char_ids, text_offsets)
        pre_tokens = pack_binary_array(boundaries, char_ids).dictionary_encode()
        dict_offsets, dict_char_ids = unpack_binary_array(
            pre_tokens.dictionary, self._dtype
        )
        merged_symbols, lengths = self._merges.merge(
            self._symbol_of_letter[dict_char_ids], dict_offsets
        )
        counts = np.add.reduceat(
            self._tokens_of[merged_symbols], lengths_to_offsets(lengths)[:-1]
        )
        cumulative_counts = lengths_to_offsets(counts[pre_tokens.indices.to_numpy()])
        return np.diff(cumulative_counts[np.searchsorted(boundaries, text_offsets)])

    def _pre_token_offsets(
        self, char_ids: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return pre-token boundaries, splitting at bigrams that occur in no piece because no merge can span them."""
        can_merge = np.zeros((len(self._symbol_of_letter),) * 2, bool)
        can_merge[tuple(self._adjacent_letters.T)] = True
        is_boundary = np.ones(len(char_ids) + 1, bool)
        is_boundary[1:-1] = ~can_merge[char_ids[:-1], char_ids[1:]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the number of ids SentencePiece's `encode` returns for the full text, excluding BOS and EOS.

    Null and empty texts count as 0, and counts are exact for texts of any length. Pairs of equal rank merge
    leftmost first. All rows (including duplicates) and other columns are preserved; empty input gives empty output.
    """
    counter = PieceCounter(model_path)

    def count_batch(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for rows, chunk in iter_text_slices(texts, 8 * MEGABYTE):
            counts[rows] = counter.count(chunk.to_pylist())
        return pa.array(counts)

    return docs.withColumn("n_tokens", map_texts(docs, count_batch, "long"))
