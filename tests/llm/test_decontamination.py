from random import Random

import pytest

from gridtally.llm import queries
from gridtally.llm.decontamination import (
    build_index,
    build_contamination_report,
    drop_contaminated,
    find_matches,
)
from gridtally.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.support import LONG_TEXT, REPEATED_TEXT, documents
from tests.support import make_df, get_query_plan, collect_sorted


def benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", list(items))


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_docs):
    expected = brute_force.compute_benchmark_overlap(
        sample_docs, read_table(spark, sample_dir, "benchmark").collect()
    )
    assert any(n_matched for _, _, n_matched, _ in expected)
    assert collect_sorted(queries.benchmark_overlap(spark, sample_dir)) == [
        (
            doc_id,
            n_words,
            n_matched,
            len(items),
            brute_force.sha256(items),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, items in expected
    ]


@pytest.mark.parametrize("block_words", [100, 10_000])
def test_frequent_words_match_brute_force_across_segments_and_blocks(
    spark, tmp_path, block_words
):
    rng = Random(5)

    def generate_text(n_words):
        return "".join(
            rng.choice("aAbcéÉ") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
        )

    docs = [(doc_id, generate_text(rng.randrange(40))) for doc_id in range(80)]
    items = [(item_id, generate_text(3 + item_id % 9)) for item_id in range(30)] + [
        (30, "a " * 12),
        (31, "a " * 12),
    ]
    index_df = build_index(
        documents(spark, docs), f"{tmp_path}/index", segment_bytes=500
    )
    matches_df = find_matches(
        index_df, benchmark(spark, items), window=5, block_words=block_words
    )
    report_df = build_contamination_report(index_df, matches_df).drop("contaminated")
    assert collect_sorted(report_df) == brute_force.compute_benchmark_overlap(
        docs, items, width=5
    )


def test_large_benchmark_scans_positions_once_and_is_not_collected_to_driver(
    spark, sample_docs, monkeypatch
):
    def collect_single_row(df, original_collect=type(spark.range(0)).collect):
        (row,) = original_collect(df)
        return [row]

    rng = Random(6)
    doc_words = [text.split() for _, text in sample_docs]
    items = [
        (item_id, " ".join(rng.choice(doc_words)[item_id % 9 :][: 4 + item_id % 30]))
        for item_id in range(400)
    ]
    items += [
        (400 + item_id, f"{text} unheard-of {text}") for item_id, text in items[:50]
    ] + [(450, None)]
    index_df = build_index(documents(spark, sample_docs), segment_bytes=20_000)
    with monkeypatch.context() as patch:
        patch.setattr(type(index_df), "collect", collect_single_row)
        matches_df = find_matches(index_df, benchmark(spark, items), block_words=70)
    assert [
        line.count("positions")
        for line in get_query_plan(matches_df).splitlines()
        if "ReadSchema" in line
    ].count(1) == 1
    report_df = build_contamination_report(index_df, matches_df).drop("contaminated")
    assert collect_sorted(report_df) == brute_force.compute_benchmark_overlap(
        sample_docs, items
    )


@pytest.mark.parametrize("slack", [0, 1, 2])
def test_proximity_search_allows_gaps_but_not_reordering_or_cross_document_matches(
    spark, slack
):
    texts = [
        "x a b c d x",
        "a b x c d",
        "a x b c x d",
        "a c b d",
        "a x x x b c d",
        "x a b",
        "c d x",
    ]
    index_df = build_index(
        documents(spark, enumerate(texts), partitions=1).sortWithinPartitions("doc_id")
    )
    matches_df = find_matches(
        index_df, benchmark(spark, [(7, "A, b; c d")]), slack=slack
    )
    assert (
        collect_sorted(matches_df, "document.doc_id", "start", "end")
        == [(0, 1, 5), (1, 0, 5), (2, 0, 6)][: slack + 1]
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs, no_docs):
    suffix = " ".join(LONG_TEXT.split()[-11:])
    items_df = benchmark(
        spark,
        [(1, None), (2, " - "), (None, suffix), (3, REPEATED_TEXT), (3, REPEATED_TEXT)],
    )
    index_df = build_index(odd_docs)
    assert collect_sorted(
        build_contamination_report(index_df, find_matches(index_df, items_df))
    ) == [
        *((doc_id, 0, 0, [], False) for doc_id in (1, 2, 3)),
        (4, 60_000, 11, [], True),
        *((doc_id, 40, 40, ["3"], True) for doc_id in (5, 5, 6)),
        (None, 0, 0, [], False),
        (None, 30, 0, [], False),
    ]
    assert collect_sorted(drop_contaminated(odd_docs, items_df)) == collect_sorted(
        odd_docs.filter("coalesce(doc_id, 0) < 4")
    )
    assert collect_sorted(
        drop_contaminated(odd_docs, benchmark(spark, []))
    ) == collect_sorted(odd_docs)
    assert drop_contaminated(no_docs, items_df).isEmpty()
    assert drop_contaminated(odd_docs.filter("doc_id < 4"), items_df).count() == 3
