"""Classify URLs as allowed or blocked using explicit rules first, then logistic regression on hashed character n-grams.

Features and scores are native column expressions, so classification is a single scan with no shuffle or Python UDF.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    from_json,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from gridtally.llm.frames import let, with_struct_fields
from gridtally.sources.scratch import materialize, scratch_scope

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An allow or block rule matching a host and its subdomains, for paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlFeatures:
    """Character n-grams of the given sizes, hashed into `buckets`. Host and path share one feature space."""

    sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 1 << 16

    def of(self, url_parts: Column) -> Column:
        """Return the distinct n-gram buckets of a URL's `host` and `path`."""
        hashed_ngrams = [
            self._hashed(url_parts[name], size)
            for name in ("host", "path")
            for size in self.sizes
        ]
        return array_distinct(concat(*hashed_ngrams))

    def _hashed(self, text: Column, size: int) -> Column:
        ngrams = regexp_extract_all(
            concat(lit("^"), text, lit("$")), lit(f"(?s)(?=(.{{{size}}}))."), 1
        )
        return transform(ngrams, lambda ngram: pmod(F.hash(ngram), lit(self.buckets)))


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model over hash buckets. Buckets not seen in training have zero weight."""

    features: UrlFeatures = UrlFeatures()
    intercept: float = 0.0
    weights: dict[int, float] = field(default_factory=dict)

    def block_probability(self, url_parts: Column) -> Column:
        """Return the probability that a URL with this `host` and `path` should be blocked."""
        dense_weights = [
            self.weights.get(bucket, 0) for bucket in range(self.features.buckets)
        ]
        # One JSON string that the optimiser constant-folds into an array is far cheaper to plan than a literal per weight.
        weights = from_json(
            lit(json.dumps(dense_weights, separators=(",", ":"))), "array<double>"
        )
        logit = aggregate(
            self.features.of(url_parts),
            lit(self.intercept),
            lambda acc, bucket: acc + weights[bucket],
        )
        return 1 / (1 + exp(-logit))


def split_url(url: Column) -> Column:
    """Parse the `host` (ASCII lower-cased) and `path` after the first `://`. Both are empty if there is no `://`."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return struct(
        translate(host, _UPPER_CASE, _UPPER_CASE.lower()).alias("host"),
        path.alias("path"),
    )


def train_url_model(
    labelled_urls: DataFrame,
    features: UrlFeatures = UrlFeatures(),
    max_examples: int = 100_000,
    penalty: float = 0.003,
) -> UrlModel:
    """Fit a model on a table of `url` and boolean `blocked`, with an L2 `penalty`.

    Trains on at most `max_examples` distinct rows, sampled by hash; rows containing nulls are dropped. Class weights
    are balanced, because the class ratio of a hand-curated table is not representative of the web.
    If either class is missing, only the smoothed class prior is learned; with no examples, nothing is blocked.
    """
    valid_urls = (
        labelled_urls.select("url", col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    sample = valid_urls.orderBy(xxhash64("url"), "url", "label").limit(max_examples)
    buckets = let(split_url(col("url")), features.of).cast("array<string>")
    with scratch_scope():
        examples = materialize(
            sample.select("label", buckets.alias("buckets")), "url-examples"
        )
        num_blocked, num_allowed = examples.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        if not num_blocked or not num_allowed:
            return UrlModel(features, math.log((num_blocked + 1) / (num_allowed + 1)))
        vectoriser = CountVectorizer(
            inputCol="buckets", outputCol="features", vocabSize=features.buckets
        ).fit(examples)
        class_weight = (
            (num_blocked + num_allowed)
            / 2
            / when(col("label") == 1, num_blocked).otherwise(num_allowed)
        )
        estimator = LogisticRegression(
            regParam=penalty, standardization=False, maxIter=30, tol=1e-4
        )
        lr_model = estimator.setWeightCol("weight").fit(
            vectoriser.transform(examples.withColumn("weight", class_weight))
        )
    weights = dict(
        zip(
            map(int, vectoriser.vocabulary),
            lr_model.coefficients.toArray().round(6).tolist(),
        )
    )
    return UrlModel(features, lr_model.intercept, weights)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `block_probability` and `verdict` (allow or block) based on the `url` column.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, `rule` is null and
    the URL is blocked when its probability exceeds `threshold`. A URL that is null, empty or missing `://` has an
    empty host and path and is scored by the intercept alone. Long URLs are not truncated. All rows (including
    duplicates) and other columns are preserved; empty input gives empty output.
    """
    if unknown_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"unknown verdicts: {sorted(unknown_verdicts)}")

    def build_result(url_parts: Column, rule: Column, probability: Column) -> Column:
        model_verdict = when(probability > threshold, "block").otherwise("allow")
        return (
            url_parts.withField("rule", rule["name"])
            .withField("block_probability", probability)
            .withField("verdict", coalesce(rule["verdict"], model_verdict))
        )

    def classify(url_parts: Column) -> Column:
        return let(
            model.block_probability(url_parts),
            lambda prob: build_result(
                url_parts, _longest_matching_rule(url_parts, rules), prob
            ),
        )

    return with_struct_fields(pages, let(split_url(col("url")), classify))


def cross_validate_by_host(labelled_urls: DataFrame, num_folds: int = 4) -> DataFrame:
    """Return out-of-fold `classify_urls` predictions for a labelled table, with folds grouped by host.

    Splitting by URL would leak hosts across folds and only measure memorisation. A leading `www.` is ignored.
    """
    fold = pmod(
        xxhash64(regexp_replace(split_url(col("url"))["host"], r"^www\.", "")),
        lit(num_folds),
    )
    predictions = (
        classify_urls(
            labelled_urls.filter(fold == n),
            train_url_model(labelled_urls.filter(fold != n)),
        )
        for n in range(num_folds)
    )
    return reduce(DataFrame.union, predictions)


def _longest_matching_rule(url_parts: Column, rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), url_parts["host"])
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    match_exprs = [
        when(
            dotted_host.endswith(f".{host}") & url_parts["path"].startswith(path),
            struct(lit(host + path).alias("name"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
