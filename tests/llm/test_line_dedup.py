import time
from random import Random

import pyarrow as pa
import pytest

from gridtally.llm import queries
from gridtally.llm.line_dedup import remove_repeated_units
from gridtally.llm.words import NON_ALPHANUMERIC, mix64, split_words
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_preserves_rows_and_columns,
    documents,
    generate_prose,
)
from tests.support import collect_sorted


def assert_long_repeats_removed(docs, removed_spans):
    """Assert that the interior of every repeated passage longer than 50 words lies within a removed span."""
    repeats = brute_force.find_repeated_windows(docs, 51)
    assert repeats
    for doc_id, windows in repeats.items():
        for interior in (window[17:-14] for window in windows):
            assert any(
                start <= interior[0][0] and interior[-1][1] <= end
                for start, end in removed_spans[doc_id]
            )


def test_sentence_dedup_of_sample_corpus_matches_brute_force(spark, sample_docs):
    cleaned_df = remove_repeated_units(documents(spark, sample_docs), "sentence")
    expected = brute_force.remove_repeated_runs(sample_docs, "sentence", 20)
    assert (
        dict(collect_sorted(cleaned_df, "doc_id", "clean_text"))
        == expected
        != dict(sample_docs)
    )


def test_phrase_dedup_of_sample_corpus_matches_brute_force(
    spark, sample_dir, sample_docs
):
    def compute_gap_hashes(words):
        hashes = split_words(pa.array(words), NON_ALPHANUMERIC).hashes
        return (mix64(mix64(hashes[:-1]) + hashes[1:]) % 2**32).tolist()

    actual = dict(
        collect_sorted(
            queries.passage_dedup_report(spark, sample_dir), "doc_id", "clean_text"
        )
    )
    assert actual == brute_force.remove_repeated_runs(
        sample_docs, "sentence", 20, compute_gap_hashes
    )


def test_removes_30k_spans_from_10mb_document_in_one_pass(spark):
    footer = f"{generate_prose(50, 'footer')}\n"
    lines = [
        f"\N{ZERO WIDTH NO-BREAK SPACE}😀 {i} is a line of its own.\n"
        for i in range(30_001)
    ]
    docs_df = documents(spark, [(1, footer.join(lines) + footer)])
    start_time = time.monotonic()
    (row,) = remove_repeated_units(docs_df).collect()
    assert len(row.text.encode()) > 10**7 and len(row.removed_spans) == 30_000
    assert row.clean_text.split(footer) == [lines[0], "".join(lines[1:])]
    # Rescanning from the start of the text for each span would take about 15 minutes.
    assert time.monotonic() - start_time < 120


def test_removes_long_repeats_from_sample_corpus_and_spans_reproduce_clean_text(
    spark, sample_dir, sample_docs
):
    texts, removed_spans = dict(sample_docs), {}
    for row in queries.passage_dedup_report(spark, sample_dir).collect():
        text = texts[row.doc_id]
        removed_spans[row.doc_id] = [
            tuple(map(int, span.split(":")))
            for span in row.removed_spans.split(",")
            if span
        ]
        for start, end in reversed(removed_spans[row.doc_id]):
            text = text[:start] + text[end:]
        assert text == row.clean_text and row.has_repeats == bool(row.removed_spans)
    assert removed_spans.keys() == texts.keys()
    assert_long_repeats_removed(sample_docs, removed_spans)


@pytest.mark.parametrize(
    "gaps", [[" "], [" "] * 30 + [". ", "\n"], [" ", "! "], ["!! "]]
)
def test_removes_duplicate_passage_at_any_offset_and_preserves_surrounding_words(
    spark, gaps
):
    rng = Random(2)

    def generate_words(prefix, count):
        return "".join(
            f"{prefix}{rng.randrange(10**9)}{rng.choice(gaps)}" for _ in range(count)
        )

    passages = [generate_words("sharéd", 51) for _ in range(40)]
    docs = [
        (
            n,
            generate_words("own", n % 23)
            + passages[n % 40]
            + generate_words("own", n % 19),
        )
        for n in range(200)
    ]
    rows = remove_repeated_units(documents(spark, docs, partitions=5)).collect()
    assert_long_repeats_removed(docs, {row.doc_id: row.removed_spans for row in rows})
    for row in rows:
        assert row.clean_text.count("own") == row.text.count("own")
        assert row.n_removed_words == 51 - row.clean_text.count("sharéd")
        assert (row.clean_text == row.text) == (row.doc_id < 40)


def test_reordered_common_words_are_not_duplicates(spark):
    rng = Random(3)
    vocabulary = [f"word{i}" for i in range(30)]
    docs_df = documents(
        spark,
        [(doc_id, " ".join(rng.choices(vocabulary, k=500))) for doc_id in range(200)],
    )
    assert (
        remove_repeated_units(docs_df, min_words=4)
        .filter("n_removed_words > 0")
        .isEmpty()
    )


def test_duplicate_rows_are_cleaned_identically_across_batches(spark):
    first = generate_prose(24, "first")
    second = generate_prose(24, "second")
    duplicate_row = (3, f"{first} {second}")
    docs_df = documents(spark, [(1, first), duplicate_row], partitions=1).union(
        documents(spark, [(2, second), duplicate_row], partitions=1)
    )
    cleaned_df = remove_repeated_units(docs_df).filter("doc_id = 3")
    assert collect_sorted(cleaned_df, "n_removed_words", "clean_text") == [(48, "")] * 2


@pytest.mark.parametrize("unit", ["line", "sentence"])
def test_random_texts_from_small_vocabulary_match_brute_force(spark, unit):
    rng = Random(1)
    fragments = ["É b", "é,  B", "c 😀", "d", ". ", "! ", "\n", "\n\n", " ", "--"]
    docs = [
        (doc_id, "".join(rng.choices(fragments, k=25)))
        for doc_id in rng.sample(range(-99, 99), 60)
    ]
    cleaned_df = remove_repeated_units(
        documents(spark, docs, partitions=5), unit, min_words=3
    )
    assert dict(
        collect_sorted(cleaned_df, "doc_id", "clean_text")
    ) == brute_force.remove_repeated_runs(docs, unit, 3)


def test_removes_passage_within_line_and_keeps_short_common_phrase(spark):
    passage = generate_prose(32)
    earlier_text = f"Thank you so much. This is another one. {passage}"
    docs_df = documents(
        spark,
        [
            (2, f"Thank you so much. Das ist sehr süß! {passage} The end."),
            (1, earlier_text),
        ],
    )
    assert collect_sorted(
        remove_repeated_units(docs_df),
        "doc_id",
        "n_removed_words",
        "removed_spans",
        "clean_text",
    )[1] == (
        2,
        32,
        [(37, 38 + len(passage))],
        "Thank you so much. Das ist sehr süß! The end.",
    )


def test_reordered_one_word_sentences_are_not_duplicates(spark):
    words = [f"Word{i}!" for i in range(40)]
    docs_df = documents(spark, [(1, " ".join(words)), (2, " ".join(reversed(words)))])
    assert collect_sorted(remove_repeated_units(docs_df), "n_removed_words") == [
        (0,),
        (0,),
    ]


def test_paragraph_dedup_requires_full_paragraph_match(spark):
    docs_df = documents(spark, [(1, "a\nb\n\nc\nd"), (2, "a\nx\n \nC d\n\ne")])
    assert collect_sorted(
        remove_repeated_units(docs_df, "paragraph", 1), "clean_text"
    ) == [("a\nb\n\nc\nd",), ("a\nx\n \ne",)]


def test_edge_case_rows_keep_text_unless_it_duplicates_lower_doc_id(
    spark, odd_docs, no_docs
):
    cleaned_df = remove_repeated_units(odd_docs)
    expected_df = documents(
        spark,
        [(doc_id, "" if doc_id == 6 else text) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert collect_sorted(cleaned_df, "doc_id", "clean_text") == collect_sorted(
        expected_df
    )
    assert_preserves_rows_and_columns(cleaned_df, {"clean_text"})
    assert remove_repeated_units(no_docs).isEmpty()
    assert collect_sorted(
        remove_repeated_units(odd_docs.filter("doc_id < 3")), "clean_text"
    ) == [("",), (None,)]
