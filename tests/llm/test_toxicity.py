"""Toxicity classifier tests. The insults and severity grades are synthetic test data."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from gridtally.llm import queries
from gridtally.llm.ordinal import SparseRows, fit_ordinal
from gridtally.llm.tables import read_table
from gridtally.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    grade_toxicity,
    build_training_sample,
    hash_words_to_buckets,
)
from tests.llm import brute_force
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_rows_and_columns,
    documents,
    generate_prose,
)
from tests.support import make_df, collect_sorted

INSULTS = ("", "silly", "nasty", "VILE")


def make_graded_texts(doc_ids):
    return [
        (doc_id, f"{generate_prose(30, doc_id)} {INSULTS[doc_id % 4]}")
        for doc_id in doc_ids
    ]


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, grade int", rows)


@pytest.fixture(scope="module")
def model(spark):
    grades = [(doc_id, doc_id % 4) for doc_id in range(400)] + [
        (None, 3),
        (0, None),
        (3, 0),
        (999, 1),
    ]
    return SeverityModel.fit(
        build_training_sample(
            documents(spark, make_graded_texts(range(400)), True), labels(spark, grades)
        )
    )


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.5)
    grades = np.array([0, 1, 2, 5])[
        np.searchsorted([-1, 0.5, 2], dense @ [2, -1, 0] + rng.logistic(size=20_000))
    ]
    features = SparseRows(dense.shape, *np.nonzero(dense), dense[dense != 0])
    fitted = fit_ordinal(features, grades)
    assert [*fitted.weights, *fitted.thresholds] == pytest.approx(
        [2, -1, 0, -1, 0.5, 2], abs=0.08
    )
    assert fitted.predict(features)[0].mean() == pytest.approx(grades.mean(), abs=0.02)


def test_predicts_grades_of_held_out_texts(spark, model):
    for row in grade_toxicity(
        documents(spark, make_graded_texts(range(400, 440))), model
    ).collect():
        assert (row.grade, row.toxic) == (row.doc_id % 4, row.doc_id % 4 > 0)
        assert row.expected_severity == pytest.approx(row.grade, abs=0.1)


def test_detects_toxicity_at_end_of_long_text(spark, model):
    docs = documents(spark, [(1, LONG_TEXT), (2, LONG_TEXT + " vile" * 5)])
    assert collect_sorted(drop_toxic(docs, model), "doc_id") == [(1,)]


def test_binary_labels_yield_two_grades_and_generalize_to_held_out_documents(
    spark, data_root
):
    data_dir = os.path.join(data_root, "sf0.1")
    docs = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    model = SeverityModel.fit(
        build_training_sample(docs, labels_df.filter("doc_id % 4 > 0"))
    )
    holdout_df = docs.join(
        labels_df.filter("doc_id % 4 = 0").toDF("doc_id", "flag"), "doc_id"
    )
    toxic_rates = dict(
        collect_sorted(
            grade_toxicity(holdout_df, model)
            .groupBy("flag")
            .agg(avg(col("toxic").cast("int")))
        )
    )
    assert (
        model.regression.grades.tolist() == [0, 1]
        and toxic_rates[0] < 0.01
        and toxic_rates[1] >= 0.9
    )


def compute_reference_toxicity(docs, labels_by_id):
    """Compute each text's toxicity probability using dense matrices and Newton's method.

    Only the hash function is shared with the implementation under test.
    """
    doc_words = [brute_force.WORD_PATTERN.findall(text.lower()) for _, text in docs]
    vocabulary = sorted({word for words in doc_words for word in words})
    buckets_by_word = defaultdict(list)
    for word_idx, bucket in zip(*hash_words_to_buckets(pa.array(vocabulary))[:2]):
        buckets_by_word[vocabulary[word_idx]].append(bucket)
    bags, first_by_sketch, train_idx = (
        [
            Counter(bucket for word in words for bucket in buckets_by_word[word])
            for words in doc_words
        ],
        {},
        [],
    )
    for doc_idx, bag in enumerate(map(set, bags)):
        if (label := labels_by_id.get(docs[doc_idx][0])) is not None:
            first_bag = first_by_sketch.setdefault((label, *sorted(bag)[:4]), bag)
            train_idx += [doc_idx] * (
                first_bag is bag or len(bag & first_bag) < 0.75 * len(bag | first_bag)
            )
    is_toxic = np.array([labels_by_id[docs[doc_idx][0]] == 1 for doc_idx in train_idx])
    feature_buckets = sorted(
        {
            bucket
            for doc_idx in np.array(train_idx)[is_toxic]
            for bucket in bags[doc_idx]
        }
    )
    counts = np.array([[bag[bucket] for bucket in feature_buckets] for bag in bags])
    toxic_freq, clean_freq = (
        (counts[train_idx][mask] > 0).sum(axis=0) + 0.5
        for mask in (is_toxic, ~is_toxic)
    )
    weights = (
        np.log(toxic_freq / is_toxic.sum() / (clean_freq / (~is_toxic).sum()) / 1.25)
        - 2 * np.sqrt(1 / toxic_freq + 1 / clean_freq)
    ) * (toxic_freq > 2)
    length_norm = np.array([max(len(words) / 300, 1) ** 0.25 for words in doc_words])
    features = np.c_[
        (np.log1p(counts) * weights)[:, weights > 0] / length_norm[:, None],
        np.ones(len(docs)),
    ]
    x_train = features[train_idx]
    coefs = np.zeros(features.shape[1])
    penalty = np.diag([0.1] * (len(coefs) - 1) + [0])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-x_train @ coefs))
        hessian = x_train.T * (probs * (1 - probs)) @ x_train + penalty
        coefs -= np.linalg.solve(
            hessian, x_train.T @ (probs - is_toxic) + penalty @ coefs
        )
    return 1 / (1 + np.exp(-features @ coefs))


def test_report_matches_dense_reference_implementation(spark, sample_dir, sample_docs):
    expected = compute_reference_toxicity(
        sample_docs,
        dict(
            collect_sorted(read_table(spark, sample_dir, "labels"), "doc_id", "toxic")
        ),
    )
    assert (expected > 0.5).any() and collect_sorted(
        queries.toxicity_report(spark, sample_dir)
    ) == [
        (doc_id, pytest.approx(prob, abs=0.005), int(prob > 0.5), prob > 0.5)
        for (doc_id, _), prob in zip(sample_docs, expected)
    ]


def test_report_uses_severity_column_for_grades(spark, tmp_path):
    documents(spark, make_graded_texts(range(240))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    grades = [(doc_id, min(doc_id % 4, 1), doc_id % 4 or None) for doc_id in range(200)]
    make_df(spark, "doc_id bigint, toxic int, severity int", grades).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    report = queries.toxicity_report(spark, str(tmp_path))
    assert collect_sorted(report, "doc_id", "grade") == [
        (doc_id, doc_id % 4) for doc_id in range(240)
    ]


def test_training_sample_drops_only_verified_duplicates_and_respects_max_examples(
    spark,
):
    docs = documents(
        spark,
        [(doc_id, generate_prose(50, doc_id * (doc_id % 2))) for doc_id in range(100)]
        * 2,
    )
    grades = labels(spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(100)])
    sample = build_training_sample(docs, grades)
    assert (len(sample.grades), sample.grades.sum(), len(sample.words.buckets)) == (
        51,
        1,
        0,
    )
    assert len(build_training_sample(docs, grades, max_examples=10).grades) <= 10

    sorted_words = list(
        map(str, np.argsort(hash_words_to_buckets(pa.array(map(str, range(1000))))[1]))
    )
    same_sketch_rows = [
        (doc_id, " ".join(sorted_words[:8] + sorted_words[8 + doc_id :: 100]))
        for doc_id in range(100)
    ]
    assert (
        len(build_training_sample(documents(spark, same_sketch_rows), grades).grades)
        == 100
    )


def test_edge_case_rows_are_non_toxic_and_model_without_toxic_labels_drops_nothing(
    spark, odd_docs, no_docs, model
):
    graded_df = grade_toxicity(odd_docs, model)
    assert collect_sorted(graded_df, "grade") == [(0,)] * len(EDGE_CASE_ROWS)
    assert (
        collect_sorted(graded_df.filter("doc_id < 4"), "expected_severity")
        == [(0,)] * 3
    )
    assert_preserves_rows_and_columns(graded_df, {"grade", "toxic"})
    assert grade_toxicity(no_docs, model).collect() == []
    for label_rows in ([], [(1, 0), (2, 0), (5, 0)]):
        trivial_model = SeverityModel.fit(
            build_training_sample(odd_docs, labels(spark, label_rows))
        )
        assert collect_sorted(drop_toxic(odd_docs, trivial_model)) == collect_sorted(
            odd_docs
        )
