"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    md5,
    octet_length,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from gridtally.llm import pii
from gridtally.llm.alignment import TokenAligner, align_tokens, count_pairs, score_links
from gridtally.llm.clustering import cluster_vectors
from gridtally.llm.decontamination import (
    build_index,
    build_contamination_report,
    find_matches,
)
from gridtally.llm.embedding_dedup import find_near_duplicate_vectors
from gridtally.llm.line_dedup import remove_repeated_units
from gridtally.llm.near_dedup import find_near_duplicates
from gridtally.llm.packing import HarmonicPacker, pack_documents
from gridtally.llm.quality import clean_lines
from gridtally.llm.sharding import shard_documents
from gridtally.llm.tables import read_table, tokenizer_file
from gridtally.llm.token_counts import count_tokens
from gridtally.llm.toxicity import SeverityModel, grade_toxicity, build_training_sample
from gridtally.llm.url_examples import build_seed_urls
from gridtally.llm.url_filter import UrlRule, classify_urls, train_url_model
from gridtally.sources.files import exists
from gridtally.sources.scratch import materialize

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LIMIT = 4096
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
NUM_SHARDS = 8
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def build_training_pieces(
    docs: DataFrame, packer: HarmonicPacker = HarmonicPacker()
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece with its token ids and their checksum."""
    pieces = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), EOS_TOKEN_ID, packer
    )
    doc_cols = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*doc_cols, "sequence_id", "offset", "size_class", "ids")


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on `labels`, using `severity` where present and falling back to `toxic` (0 or 1)."""
    labels = read_table(spark, data_dir, "labels", severity="int").withColumn(
        "grade", coalesce("severity", "toxic")
    )
    return SeverityModel.fit(
        build_training_sample(read_table(spark, data_dir, "documents"), labels)
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, co-locating identical texts (null is treated as empty)."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        unhex(md5(text_bytes)).alias("digest"),
    )
    # Shards are balanced by row count, not derived from the id, so there is no fixed assignment for more shards.
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = shard_documents(entries, ["digest"], NUM_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pattern match counts by PII kind, a digest of those matches, and all PII spans."""
    detected = pii.detect_pii(
        read_table(spark, data_dir, "documents"), pii.starter_tagger()
    )
    pattern_spans = F.filter("pii_spans", lambda span: span["by_pattern"])

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detected.select(
        "doc_id",
        *map(count_matches, pii.PII_KINDS),
        digest,
        format_spans("pii_spans").alias("spans"),
    )


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus, returning the cleaned text and removed spans (`start:end`)."""
    spans = transform(
        "removed_spans", lambda span: concat_ws(":", span["start"], span["end"])
    )
    return remove_repeated_units(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (col("n_removed_words") > 0).alias("has_repeats"),
        "n_removed_words",
        array_join(spans, ",").alias("removed_spans"),
        "clean_text",
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, how much line cleaning removes, and whether it is kept."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    n_removed_lines = size("removed_lines").cast("long").alias("n_removed_lines")
    cleaned = clean_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", *count_cols, "base_failed", "kept", n_removed_lines, "lost_chars"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the model's context limit."""
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(COUNTING_TOKENIZER)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_LIMIT).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    index = build_index(read_table(spark, data_dir, "documents"))
    return build_contamination_report(
        index, find_matches(index, read_table(spark, data_dir, "benchmark"))
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_filter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on `url_labels` (or seed URLs if absent)."""
    has_labels = exists(spark, f"{data_dir}/url_labels.parquet")
    labelled_urls = (
        read_table(spark, data_dir, "url_labels")
        if has_labels
        else build_seed_urls(spark)
    )
    classified = classify_urls(
        read_table(spark, data_dir, "pages"), train_url_model(labelled_urls), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity on the label scale, its grade, and whether it is toxic."""
    graded = grade_toxicity(
        read_table(spark, data_dir, "documents"), train_severity_model(spark, data_dir)
    )
    return graded.select("doc_id", "expected_severity", "grade", "toxic")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label, and whether it is kept."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers' output for each document and score the token pairs by corpus frequency."""
    aligner = TokenAligner(*map(tokenizer_file, ALIGNED_TOKENIZERS))
    base_cols = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    digest = (
        when(col("n_groups") > 0, sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    aligned = align_tokens(read_table(spark, data_dir, "documents"), aligner)
    materialized = materialize(
        aligned.select(*base_cols, digest, "pairs", "pair_links"),
        "aligned",
        {"compression": "zstd"},
    )
    scored = score_links(materialized, count_pairs(materialized, aligner), aligner)
    return scored.select(*base_cols, "n_best", "count_sum", "groups_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster (k=16, three iterations), with inertias and its centroid's digest."""
    centroids, assignments = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), 64, clusters=16, rounds=3
    )
    assignments = materialize(assignments, "clusters")
    distance_sums = dict(
        assignments.groupBy("cluster")
        .agg(F.sum(col("distance").cast("decimal(27,0)")))
        .collect()
    )

    def as_long(total: int) -> Column:
        return lit(str(total)).try_cast("long")

    inertias = array(
        *[as_long(distance_sums.get(cluster, 0)) for cluster in range(len(centroids))]
    ).cast("array<long>")
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assignments.select(
        "*",
        inertias[col("cluster")].alias("cluster_inertia"),
        as_long(sum(map(int, distance_sums.values()))).alias("inertia"),
        lit(digests).cast("array<string>")[col("cluster")].alias("centroid_sha256"),
    )
