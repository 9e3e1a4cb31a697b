"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import crf, pii, queries
from gridtally.llm import tagger as tagging
from gridtally.llm.pii_examples import generate_seed_examples
from gridtally.llm.tagger import Weights, loss_and_gradients
from tests.llm import annotated, brute_force
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_rows_and_columns,
    documents,
    generate_prose,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def tagger():
    return pii.starter_tagger()


def test_report_lists_every_pattern_match(spark, sample_dir, sample_docs):
    report = sorted(queries.pii_report(spark, sample_dir).collect())
    for row, (_, text) in zip(report, sample_docs, strict=True):
        matches = brute_force.find_pattern_matches(text)
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in matches]
        assert row[1:5] == tuple(
            sum(match[0] == kind for match in matches) for kind in pii.PII_KINDS
        )
        assert row.base_sha256 == brute_force.sha256(expected_spans)
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert not row.spans or any(map(str.isdigit, text))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a.@_-+ (é٣",
                "1",
                "255.",
                "256",
                "0.",
                "a@b.c",
                "4242424242424242",
                "+4930123",
            ]
        )
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert pii.find_pattern_spans(
        "".join(fragments)
    ) == brute_force.find_pattern_matches("".join(fragments))


def test_patterns_handle_long_character_runs_without_hanging():
    assert (
        pii.find_pattern_spans(
            "a" * 500_000 + " @ " + "7" * 500_000 + " 1.2.3." + "0" * 9000
        )[0].kind
        == "ip"
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights.random(3, rng, np.float64)
    symbols = rng.integers(0, 9, (6, 4))
    tags = rng.integers(0, 3, (6, 4))
    _, gradients = loss_and_gradients(weights, symbols, tags)
    for name, values in weights._asdict().items():
        step = rng.normal(0, 1e-6, values.shape)
        loss_plus, loss_minus = (
            loss_and_gradients(weights._replace(**{name: values + s}), symbols, tags)[0]
            for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradients, name) * step).sum(), rel=1e-5
        )


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_split_at_unambiguous_positions_finds_globally_optimal_path(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    scores[2, 0] = scores[2, 1:].max() + crf.max_transition_gain(transitions) + 1e-9

    def score_path(path):
        return scores[range(7), path].sum() + transitions[(0, *path), (*path, 0)].sum()

    decoded = crf.viterbi_decode(
        np.delete(scores, 2, axis=0), np.array([0, 2]), transitions
    )
    assert tuple(np.insert(decoded, 2, 0)) == max(
        product(range(3), repeat=7), key=score_path
    )


def test_detects_held_out_spans_without_false_positives_in_prose(tagger):
    examples = generate_seed_examples(500, seed=1)
    predictions = tagger.find([text for text, _ in examples])
    assert (
        np.mean(
            [
                spans[0] in predicted
                for (_, spans), predicted in zip(examples, predictions)
            ]
        )
        > 0.9
    )
    assert tagger.find([LONG_TEXT, ""]) == [[], []]


@pytest.mark.parametrize("name", ["DEVELOPMENT", "UNSEEN_FORMS"])
def test_precision_and_recall_on_annotated_sentences(spark, tagger, name):
    texts, annotations = zip(*map(annotated.parsed, getattr(annotated, name)))
    rows = pii.detect_pii(documents(spark, enumerate(texts)), tagger).collect()
    predicted = {
        (row.doc_id, *span[:3])
        for row in rows
        for span in row.pii_spans
        if not span.by_pattern
    }
    expected = {
        (doc_id, *span) for doc_id, spans in enumerate(annotations) for span in spans
    }
    # Training results vary slightly across CPUs; precision is typically 1 and recall at least 0.9.
    assert len(predicted & expected) >= 0.85 * max(len(predicted), len(expected))


def test_does_not_redact_non_pii_numbers_or_cards_with_invalid_check_digit(
    spark, tagger
):
    docs_df = documents(
        spark,
        enumerate([*annotated.HARMLESS, "The card 4242 4242 4242 4241 is no card."]),
    )
    assert collect_sorted(pii.redact_pii(docs_df, tagger)) == collect_sorted(docs_df)


def test_windowed_tagging_matches_single_pass_over_full_text(tagger):
    text = " ".join(
        f"{generate_prose(7 + i % 5, i)} Tel (030) 555-01{i:02} or" for i in range(40)
    )
    symbols = np.frombuffer(
        tagging._encode(f"{chr(10) * 32}{text}{chr(10) * 32}"), np.uint8
    )
    scores = tagging._compute_tag_scores(tagger.weights, symbols[:, None], margin=32)[
        :, :, 0
    ]
    tags = np.zeros(len(text), int)
    for kind, start, end in tagger.find([text])[0]:
        tags[start:end] = tagger.kinds.index(kind) + 1
    assert tags.any() and np.array_equal(
        tags, crf.viterbi_decode(scores, np.array([0]), tagger.weights.transitions)
    )


def test_detects_spans_across_window_boundaries(tagger):
    starts = range(235, 262)
    texts = [
        generate_prose(60)[: start - 1] + " (030) 555-0142 " + generate_prose(60)
        for start in starts
    ]
    assert tagger.find(texts) == [[("phone", start, start + 14)] for start in starts]


def test_detects_and_redacts_both_pattern_and_tagger_spans(spark, tagger):
    text = "😀 write to ann.lee@example.org or call (030) 555-0142 from +1 10.20.30.40 today"
    docs_df = documents(spark, [(1, f"{LONG_TEXT} {text}")])
    (spans,) = pii.detect_pii(docs_df, tagger).select("pii_spans").first()
    assert [
        (span.kind, span.start - len(LONG_TEXT) - 1, span.by_pattern) for span in spans
    ] == [
        ("email", 11, True),
        ("ip", 62, True),
        ("phone", 39, False),
        ("phone", 59, True),
    ]
    redacted = pii.redact_pii(docs_df, tagger).first().text
    assert (
        redacted
        == f"{LONG_TEXT} 😀 write to [email] or call [phone] from [phone] today"
    )


@pytest.mark.parametrize(
    ("kind", "form"), [("badge", "ID-{:06}"), ("postcode", "{:05}")]
)
def test_tagger_learns_new_entity_type_from_dataframe_even_with_short_spans(
    spark, kind, form
):
    def make_example(seed):
        prefix = generate_prose(3 + seed % 9, seed) + " "
        value = form.format(seed * 7919 % 10**5)
        return f"{prefix}{value} {generate_prose(6, -seed)}", [
            (kind, len(prefix), len(prefix + value))
        ]

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    labelled_df = spark.createDataFrame(
        [*map(make_example, range(200)), (None, None)], schema
    )
    text, spans = make_example(999)
    detected_df = pii.detect_pii(
        documents(spark, [(1, text)]), pii.train_tagger(labelled_df, steps=120)
    )
    assert collect_sorted(detected_df, "pii_spans") == [([(*spans[0], False)],)]
    assert pii.train_tagger(labelled_df.limit(0)).find([text]) == [[]]


def test_edge_case_rows_have_no_spans_and_are_unchanged(odd_docs, no_docs, tagger):
    detected_df = pii.detect_pii(odd_docs, tagger)
    assert collect_sorted(detected_df, "pii_spans") == [([],)] * len(EDGE_CASE_ROWS)
    assert_preserves_rows_and_columns(detected_df, {"pii_spans"})
    assert collect_sorted(pii.redact_pii(odd_docs, tagger)) == collect_sorted(odd_docs)
    assert pii.detect_pii(no_docs, tagger).collect() == []
