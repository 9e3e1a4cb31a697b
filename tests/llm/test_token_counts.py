import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gridtally.llm import queries
from gridtally.llm.tables import tokenizer_file
from gridtally.llm.token_counts import PieceCounter, count_tokens
from tests.llm.support import assert_preserves_rows_and_columns
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def counter(model_path):
    return PieceCounter(model_path)


@pytest.fixture(scope="module")
def library_count(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    return lambda text: len(model.encode(text or ""))


def test_report_matches_sentencepiece(spark, sample_dir, sample_docs, library_count):
    expected = [
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text in sample_docs
    ]
    assert collect_sorted(queries.token_count_report(spark, sample_dir)) == [
        (*row, row[2] > 4096) for row in expected
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.text() | st.text("aaeeinrst  ▁\n\r=-<s>/0é漢😀\x00", max_size=80), min_size=1
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library_count, texts):
    assert counter.count(texts).tolist() == [library_count(text) for text in texts]


def test_counts_match_sentencepiece_for_ties_and_long_runs(counter, library_count):
    runs = [
        pattern * repeats
        for pattern in (" ", "a", "=", "ther", "ab")
        for repeats in (*range(1, 40), 511, 512, 513, 9001)
    ]
    assert counter.count(runs).tolist() == [library_count(text) for text in runs]


def test_counts_tokens_for_every_edge_case_row(
    odd_docs, no_docs, model_path, library_count
):
    counts_df = count_tokens(odd_docs, model_path)
    assert all(
        n_tokens == library_count(text)
        for text, n_tokens in collect_sorted(counts_df, "text", "n_tokens")
    )
    assert_preserves_rows_and_columns(counts_df, {"n_tokens"})
    assert count_tokens(no_docs, model_path).collect() == []
