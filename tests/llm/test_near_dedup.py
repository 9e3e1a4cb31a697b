from random import Random

import pytest

from gridtally.llm import frames, near_dedup, queries, rare_shingles
from gridtally.llm.components import connected_components
from gridtally.llm.minhash import MinHash
from gridtally.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.support import LONG_TEXT, documents, generate_prose
from tests.support import make_df, collect_sorted


def mutate_text(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = str(rng.random())
    return " ".join(words)


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_docs):
    assert collect_sorted(
        queries.near_duplicate_groups(spark, sample_dir)
    ) == brute_force.find_near_duplicate_groups(sample_docs)


@pytest.mark.parametrize("block_size", [4, 30, 1024])
def test_dense_clusters_chains_and_borderline_pairs_match_brute_force_at_any_block_size(
    spark, monkeypatch, block_size
):
    rng, base_text = Random(3), generate_prose(120)
    texts = [base_text] * 40 + [
        mutate_text(base_text, rng.randint(1, 9), rng) for _ in range(120)
    ]
    texts += [mutate_text(text, 3, rng) for text in texts[-40:]]
    chain_words = generate_prose(400, "chain").split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    docs = sorted(zip(rng.sample(range(-500, 500), len(texts)), texts))
    monkeypatch.setattr(frames, "MAX_BROADCAST_KEYS", block_size)
    result_df = find_near_duplicates(
        documents(spark, docs, partitions=4), block_size=block_size
    )
    assert collect_sorted(result_df) == brute_force.find_near_duplicate_groups(docs)


@pytest.mark.parametrize("strip", [2, 256])
def test_variable_length_templated_pages_with_near_duplicates_match_brute_force(
    spark, monkeypatch, strip
):
    monkeypatch.setattr(rare_shingles, "_BLOCKS_PER_STRIP", strip)
    rng, texts = Random(4), []
    for site, min_length in enumerate((34, 20, 2)):
        template = generate_prose(160, f"site {site}")
        lengths = [
            min_length,
            *(rng.randint(max(min_length, 27), 60) for _ in range(90)),
        ]
        pages = [
            f"{template} {generate_prose(length, rng.random())}" for length in lengths
        ]
        texts += [
            *pages,
            *(mutate_text(page, rng.randint(1, 7), rng) for page in pages[-25:]),
        ]
    docs = sorted(zip(rng.sample(range(1000), len(texts)), texts))
    actual = collect_sorted(find_near_duplicates(documents(spark, docs), block_size=3))
    assert (
        actual == brute_force.find_near_duplicate_groups(docs)
        and 100 < sum(kept for *_, kept in actual) < 250
    )


def test_pages_sharing_only_a_template_are_pruned_before_second_comparison_pass(
    spark, monkeypatch
):
    def block_links_spy(df, minhash, original_block_links=near_dedup._block_links):
        row_counts.append(df.count())
        return original_block_links(df, minhash)

    row_counts = []
    monkeypatch.setattr(near_dedup, "_block_links", block_links_spy)
    page_body_expr = "array_join(transform(sequence(1, 34), word -> hex(xxhash64(id % 7990, word))), ' ')"
    pages_df = spark.range(8000).selectExpr(
        "id AS doc_id",
        f"concat_ws(' ', '{generate_prose(160)}', {page_body_expr}, id) AS text",
    )
    dropped_df = find_near_duplicates(pages_df).filter("NOT kept")
    assert collect_sorted(dropped_df, "doc_id", "component_id") == [
        (7990 + i, i) for i in range(10)
    ]
    assert row_counts[0] < 20 * 8000 and row_counts[1] <= 20


def test_handles_threshold_boundaries_casing_short_texts_and_long_text_suffixes(spark):
    midpoint = len(LONG_TEXT) // 2
    texts = [
        "a b c d e f g",
        "A  b\tc d e f g h",
        "k l m n o p",
        "k l m n o p q",
        "É x",
        "é x",
        "É X",
        "É x y",
    ]
    docs = list(
        enumerate(
            [
                *texts,
                LONG_TEXT,
                "new " + LONG_TEXT,
                LONG_TEXT[:midpoint] + generate_prose(30_000),
            ]
        )
    )
    actual = collect_sorted(find_near_duplicates(documents(spark, docs)))
    assert [row[2] for row in actual] == [0, 0, 2, 3, 4, 5, 4, 7, 8, 8, 10]
    assert actual == brute_force.find_near_duplicate_groups(docs)


def test_min_matches_is_derived_from_false_negative_rate():
    assert (MinHash().min_matches, MinHash(min_percent=100).min_matches) == (32, 64)
    with pytest.raises(ValueError, match="coordinates"):
        MinHash(coordinates=4)


def test_long_shuffled_path_is_one_connected_component(spark):
    path = Random(0).sample(range(1, 41), 40)
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [*zip(path, path[1:]), (50, 50), (61, 60), (60, 61)],
    )
    assert collect_sorted(connected_components(edges_df)) == [
        *((node, 1) for node in range(2, 41)),
        (61, 60),
    ]


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert collect_sorted(find_near_duplicates(odd_docs)) == [
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        (4, 59_996, 4, True),
        (5, 36, 5, True),
        (5, 36, 5, True),
        (6, 36, 5, False),
        (None, 0, None, True),
        (None, 26, None, True),
    ]
    assert collect_sorted(drop_near_duplicates(odd_docs)) == collect_sorted(
        odd_docs.filter("NOT doc_id <=> 6").distinct()
    )
    assert find_near_duplicates(no_docs).isEmpty()
