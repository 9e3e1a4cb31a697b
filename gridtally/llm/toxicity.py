"""Grade document toxicity with ordinal regression on hashed bag-of-words features.

Each word and its prefix are hashed into a fixed number of buckets, so rare forms of a stem share a feature.
A bucket's count is weighted by how significantly more often it occurs in toxic than in clean training texts.
Most buckets have zero weight, so the feature matrix is sparse and there is no vocabulary to select or cap.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    count_if,
    explode,
    log,
    size,
    sqrt,
    when,
    xxhash64,
)

from gridtally.llm.frames import broadcast_if_small, with_struct_fields
from gridtally.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from gridtally.llm.ragged import to_list_array, run_start_mask, iter_text_slices
from gridtally.llm.words import NON_ALPHANUMERIC, mix64, split_words
from gridtally.llm.workers import map_texts
from gridtally.operators.joins import salted_join
from gridtally.sources.scratch import materialize, scratch_scope

# Buckets are never stored densely, so the hash space can be large enough that collisions are rare even for long texts.
_BUCKET_BITS = 31
_STEM_BYTES = 6
# A bucket's weight is log(lift / `_MIN_LIFT`) minus `_STANDARD_ERRORS` standard errors.
_MIN_LIFT, _STANDARD_ERRORS = 1.25, 2
# Texts with more words than this match more weighted buckets by chance, so their features are scaled down.
_TYPICAL_WORD_COUNT = 300
_SKETCH_BUCKETS, _COPY_PERCENT = 4, 75


def hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every lower-cased word and stem, plus each text's word count."""
    words = split_words(pc.utf8_lower(texts), NON_ALPHANUMERIC)
    full_words = np.arange(len(words.hashes)), words.hashes
    word_indices, hashes = map(
        np.concatenate, zip(full_words, words.stems(_STEM_BYTES))
    )
    rows = np.repeat(np.arange(len(texts)), words.counts)
    return (
        rows[word_indices],
        (mix64(hashes) >> 64 - _BUCKET_BITS).view(np.int64),
        words.counts,
    )


class WordWeights(NamedTuple):
    """The hash `buckets` with non-zero weight, and their `weights`."""

    buckets: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return a sparse matrix of weighted log counts (one column per bucket) and each text's word count."""
        rows, buckets, word_counts = hash_words_to_buckets(texts)
        columns = pd.Index(self.buckets).get_indexer(buckets)
        packed_keys, counts = np.unique(
            rows[columns >= 0] << _BUCKET_BITS | columns[columns >= 0],
            return_counts=True,
        )
        rows, columns = np.divmod(packed_keys, 1 << _BUCKET_BITS)
        values = (
            np.log1p(counts)
            * self.weights[columns]
            / np.maximum(word_counts[rows] / _TYPICAL_WORD_COUNT, 1) ** 0.25
        )
        return (
            SparseRows((len(texts), len(self.buckets)), rows, columns, values),
            word_counts,
        )


class TrainingSample(NamedTuple):
    """Word weights (`words`) fitted on labelled documents, with those documents' `features` and `grades`."""

    words: WordWeights
    features: SparseRows
    grades: np.ndarray


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal regression model over the label grades: two for binary labels, more for graded labels."""

    words: WordWeights
    regression: OrdinalModel

    @classmethod
    def fit(cls, sample: TrainingSample, penalty: float = 0.1) -> "SeverityModel":
        """Fit the model. It predicts a constant if the sample has only one grade, and 0 if the sample is empty."""
        return cls(sample.words, fit_ordinal(sample.features, sample.grades, penalty))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected and median grade of each text."""
        features, word_counts = self.words.features(texts)
        expected, median = self.regression.predict(features)
        return expected * (word_counts > 0), median * (word_counts > 0)


def build_training_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> TrainingSample:
    """Prepare training data from `labels` (`doc_id`, `grade`; 0 is clean and higher is more toxic).

    Samples at most `max_examples` labelled documents by a hash of the id. Labels containing nulls are dropped, and
    an id with several labels takes the highest grade. Confirmed near-duplicates of an earlier text with the same
    grade are removed; otherwise every word of a heavily duplicated text would appear predictive.
    """
    valid_labels = labels.select("doc_id", col("grade").cast("int")).dropna()
    max_grades = valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    with scratch_scope():
        sampled_labels = materialize(
            max_grades.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples),
            "chosen-labels",
        )
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast_if_small(sampled_labels), "doc_id"
        )
        texts = labelled_docs.groupBy("doc_id", "grade").agg(
            F.max("text").alias("text")
        )
        bags = materialize(
            texts.withColumn(
                "bag", map_texts(texts, _build_bags_of_words, "array<int>")
            ),
            "word-bags",
        )
        deduped = bags.join(
            broadcast_if_small(materialize(_find_near_duplicate_ids(bags), "copies")),
            "doc_id",
            "left_anti",
        )
        word_weights = _fit_word_weights(deduped)
        feature_col = map_texts(
            deduped,
            lambda batch: _extract_features(batch, word_weights),
            "at array<long>, value array<double>",
        )
        table = (
            with_struct_fields(deduped, feature_col)
            .select("doc_id", "grade", "at", "value")
            .toArrow()
            .sort_by("doc_id")
        )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["at"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("at", "value")
    )
    features = SparseRows(
        (len(table), len(word_weights.buckets)), rows, columns, values
    )
    return TrainingSample(word_weights, features, table["grade"].to_numpy())


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add `expected_severity`, `grade` (the median of the predicted distribution) and `toxic` (`grade` > 0).

    Texts are never truncated. Null texts and texts with no words have severity 0. Ties for the median resolve to the
    lower grade. All rows (including duplicates) and other columns are preserved; empty input gives empty output.
    """
    return with_struct_fields(docs, _predict_toxicity(docs, model))


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Filter out the rows that `grade_toxicity` flags as toxic, leaving the rest unchanged."""
    return docs.where(~_predict_toxicity(docs, model)["toxic"])


def _predict_toxicity(docs: DataFrame, model: SeverityModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        expected = np.zeros(len(texts))
        grade = np.zeros(len(texts), np.int32)
        for rows, chunk in iter_text_slices(texts):
            expected[rows], grade[rows] = model.predict(chunk)
        return pa.StructArray.from_arrays(
            [expected, grade, grade > 0], ["expected_severity", "grade", "toxic"]
        )

    return map_texts(
        docs, predict_batch, "expected_severity double, grade int, toxic boolean"
    )


def _find_near_duplicate_ids(bags: DataFrame) -> DataFrame:
    """Return near-duplicate ids. Candidates share a bottom-k sketch and are verified by Jaccard similarity."""
    sketches = bags.select(
        "doc_id", "grade", F.slice("bag", 1, _SKETCH_BUCKETS).alias("sketch")
    )
    canonical_ids = sketches.groupBy("grade", "sketch").agg(
        F.min("doc_id").alias("first_id")
    )
    candidates = sketches.join(
        broadcast_if_small(canonical_ids), ["grade", "sketch"]
    ).where("doc_id != first_id")
    candidates = broadcast_if_small(materialize(candidates, "proposed-copies"))
    doc_bags = bags.select("doc_id", "bag")
    canonical_bags = doc_bags.toDF("first_id", "first").join(
        candidates, "first_id", "left_semi"
    )
    pairs = salted_join(
        doc_bags.join(candidates, "doc_id"),
        canonical_bags,
        ["first_id"],
        spread_by="doc_id",
    )
    intersection_size, union_size = (
        size(set_op("bag", "first")) for set_op in (array_intersect, array_union)
    )
    return pairs.where(100 * intersection_size >= _COPY_PERCENT * union_size).select(
        "doc_id"
    )


def _fit_word_weights(bags: DataFrame) -> WordWeights:
    is_toxic = col("grade") > 0
    total_toxic, total_clean = bags.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    if not total_toxic or not total_clean:
        return WordWeights(np.zeros(0, np.int64), np.zeros(0))
    toxic_count = count_if(is_toxic) + 0.5
    clean_count = count_if(~is_toxic) + 0.5
    log_lift = log(toxic_count / clean_count) + math.log(
        total_clean / total_toxic / _MIN_LIFT
    )
    weight = when(
        toxic_count > 2,
        log_lift - _STANDARD_ERRORS * sqrt(1 / toxic_count + 1 / clean_count),
    ).alias("weight")
    bucket_weights = (
        bags.select("grade", explode("bag").alias("bucket"))
        .groupBy("bucket")
        .agg(weight)
    )
    table = bucket_weights.where("weight > 0").toArrow().sort_by("bucket")
    return WordWeights(
        table["bucket"].to_numpy().astype(np.int64), table["weight"].to_numpy()
    )


def _build_bags_of_words(texts: pa.Array) -> pa.Array:
    """Return the distinct hash buckets of each text, in ascending order."""
    bags = []
    for _, chunk in iter_text_slices(texts):
        rows, buckets, _ = hash_words_to_buckets(chunk)
        packed_keys = np.sort(rows << _BUCKET_BITS | buckets)
        rows, buckets = np.divmod(
            packed_keys[run_start_mask(packed_keys)], 1 << _BUCKET_BITS
        )
        bags.append(
            to_list_array(
                np.searchsorted(rows, np.arange(len(chunk) + 1)),
                buckets.astype(np.int32),
            )
        )
    return pa.concat_arrays(bags)


def _extract_features(texts: pa.Array, word_weights: WordWeights) -> pa.Array:
    batches = []
    for _, chunk in iter_text_slices(texts):
        _, rows, columns, values = word_weights.features(chunk)[0]
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
        batches.append(
            pa.record_batch(
                {
                    "at": to_list_array(offsets, columns),
                    "value": to_list_array(offsets, values),
                }
            )
        )
    return pa.concat_arrays([batch.to_struct_array() for batch in batches])
