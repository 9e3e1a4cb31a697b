import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm import queries
from gridtally.llm.packing import (
    HarmonicPacker,
    Piece,
    assemble_sequences,
    pack_documents,
)
from gridtally.llm.tables import tokenizer_file
from gridtally.llm.token_ids import BatchEncoder
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import get_query_plan


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_sequence_lengths(pieces):
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


def test_packs_entire_sample_corpus_with_little_padding_and_no_shuffle(
    spark, sample_dir, sample_docs, encode
):
    manifest_df = queries.packing_manifest(spark, sample_dir)
    pieces = manifest_df.collect()
    ids_by_doc = {doc_id: encode(text) for doc_id, text in sample_docs}
    packed_counts = defaultdict(int)
    for piece in sorted(pieces):
        piece_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            packed_counts[piece.doc_id],
            zlib.crc32(piece_ids),
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        packed_counts[piece.doc_id] += piece.length
    lengths = get_sequence_lengths(pieces)
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(lengths) <= 2048 and sum(lengths) > 0.97 * 2048 * len(lengths)
    assert "Exchange" not in get_query_plan(manifest_df)


def test_size_class_packs_fixed_number_of_pieces_per_sequence():
    packer = HarmonicPacker(capacity=12, classes=4, max_padding=math.inf)
    pieces = [
        Piece(0, 0, length, length, None)
        for length in (7, 5, 4, 3, 6, 4, 3, 3, 4, 2, 2, 5)
    ]
    sequences = [
        [piece.length for piece in sequence] for sequence in packer.fill(pieces)
    ]
    assert sequences == [[7], [5, 6], [4, 4, 4], [3, 3, 3, 2], [5, 2]]
    assert [list(packer.cut(n_tokens)) for n_tokens in (12, 13, 31)] == [
        [12],
        [12, 1],
        [12, 12, 7],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24)))
def test_sequences_match_packing_each_size_class_independently(lengths):
    pieces, full_bins, leftovers = (
        [Piece(n, 0, length, length, None) for n, length in enumerate(lengths)],
        [],
        [],
    )
    for k in range(1, 5):
        bins = [[]]
        for piece in (piece for piece in pieces if min(24 // piece.length, 4) == k):
            if sum(other.length for other in [*bins[-1], piece]) > 24:
                bins.append([])
            bins[-1].append(piece)
        leftovers += [] if len(bins[-1]) == k < 4 else bins.pop()
        full_bins += bins
    sequences = list(HarmonicPacker(capacity=24, classes=4).fill(pieces))
    assert sorted(sequences[: len(full_bins)]) == sorted(full_bins)
    assert sorted(
        piece for sequence in sequences[len(full_bins) :] for piece in sequence
    ) == sorted(leftovers)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 9000)), st.integers(1, 40))
def test_packing_preserves_token_count_and_respects_capacity(doc_lengths, num_classes):
    packer = HarmonicPacker(classes=num_classes)
    pieces = [
        Piece(0, 0, length, doc_length, None)
        for doc_length in doc_lengths
        for length in packer.cut(doc_length)
    ]
    sequence_lengths = [
        sum(piece.length for piece in sequence) for sequence in packer.fill(pieces)
    ]
    assert sum(sequence_lengths) == sum(doc_lengths) and all(
        0 < length <= 2048 for length in sequence_lengths
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_batch_encoding_matches_tokenizers_library(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = ["", "  ", "a\x01b \x01 c", "x<|endoftext|>y <|ENDOFTEXT|>", "it's 42"]
    texts.append("İ ΣΑΣ\u00a0e\u0301 \u0301\x1c\x85\u3000😀")
    for batch in ([""], [*texts, generate_prose(500), "z" * 5000]):
        encoded = BatchEncoder(tokenizer.to_str()).encode(
            pa.array(batch, pa.large_string())
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [ids.tolist() for ids in encoded] == expected


@pytest.fixture(scope="module")
def encoder():
    return BatchEncoder(
        Tokenizer.from_file(tokenizer_file(queries.PACKING_TOKENIZER)).to_str()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.text(st.characters(codec="latin-1"))
        | st.text("aAsStJÉßµ'.,!  \u030c"),
        min_size=1,
    )
)
def test_arbitrary_text_encoding_matches_tokenizers_library(encoder, encode, texts):
    assert [
        [*ids, 1] for ids in encoder.encode(pa.array(texts, pa.large_string()))
    ] == [encode(text) for text in texts]


def test_packs_every_edge_case_row(odd_docs, no_docs, encode):
    pieces = queries.build_training_pieces(odd_docs).coalesce(1).collect()
    token_counts = sorted(
        (piece.doc_id or 0, piece.doc_tokens) for piece in pieces if piece.start == 0
    )
    assert token_counts == sorted(
        (doc_id or 0, len(encode(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    assert sum(get_sequence_lengths(pieces)) == sum(
        n_tokens for _, n_tokens in token_counts
    )
    assert queries.build_training_pieces(no_docs).isEmpty()


def test_assembled_sequences_round_trip_document_tokens(spark, encode):
    texts = [generate_prose(n_words, n_words) for n_words in (3, 9, 40)]
    docs_df = documents(spark, enumerate(texts), partitions=1)
    packer = HarmonicPacker(capacity=64, classes=4)
    pieces_df = pack_documents(
        docs_df, tokenizer_file(queries.PACKING_TOKENIZER), 1, packer
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 64, pad_id=70_000).collect()
    }
    restored_ids = defaultdict(list)
    for piece in sorted(pieces_df.collect()):
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert piece.offset in sequence.boundaries and ids[sequence.n_tokens :] == [
            70_000
        ] * (64 - sequence.n_tokens)
        restored_ids[piece.doc_id] += ids[piece.offset : piece.offset + piece.length]
    assert list(restored_ids.values()) == [encode(text) for text in texts]
