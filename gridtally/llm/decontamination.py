"""Detect benchmark contamination in a corpus with a distributed positional inverted index.

The index is partitioned by document: each row holds the postings for a few megabytes of text. This spreads
even the most frequent term's posting list across all tasks, and indexing requires no shuffle.
A persisted index can be reused for new benchmarks.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from gridtally.llm.frames import DOCUMENT_KEY_TYPE, document_key, filter_by_key
from gridtally.llm.postings import Phrases, Postings, IndexSegment
from gridtally.llm.ragged import (
    MEGABYTE,
    to_list_array,
    pack_binary_array,
    run_start_mask,
    iter_text_slices,
    unpack_binary_array,
)
from gridtally.llm.words import NON_ALPHANUMERIC, split_words
from gridtally.llm.workers import Batches, map_batches
from gridtally.sources.scratch import (
    materialize,
    materialize_step,
    create_scratch_folder,
)

_INDEX_SCHEMA = f"documents array<{DOCUMENT_KEY_TYPE}>, word_counts array<long>, terms binary, counts binary, positions binary"
_MATCH_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, item_id string, start long, end long"

# Rows are megabytes wide, so the Parquet writer must check its size after every row and keep row groups small.
_INDEX_WRITE_OPTIONS = {
    "parquet.block.size": str(16 * MEGABYTE),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def build_index(
    docs_df: DataFrame, path: str | None = None, segment_bytes: int = 4 * MEGABYTE
) -> DataFrame:
    """Index every word of `text`, write the index to a new directory `path` or to scratch space, and return it.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    """
    spark = docs_df.sparkSession
    path = path or f"{create_scratch_folder(spark, 'word-index')}/segments"
    keyed_df = docs_df.select(document_key().alias("document"), "text")
    segments_df = map_batches(
        keyed_df, partial(_build_segments, segment_bytes=segment_bytes), _INDEX_SCHEMA
    )
    segments_df = segments_df.withColumn("segment", monotonically_increasing_id())
    segments_df.write.options(**_INDEX_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(segments_df.schema).parquet(path)


def find_matches(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    slack: int = 0,
    block_words: int = 200_000,
) -> DataFrame:
    """Return the document spans that match n-grams of benchmark items (`item_id`, `text`). Spans may overlap.

    An n-gram is `window` consecutive words of an item, or the whole item if it is shorter. It matches where its
    words occur in order with at most `slack` other words in between; 0 finds exact phrases. Returns
    `document` (its `doc_id` and `text_hash`), `item_id` as a string, and word offsets `start` and `end` (exclusive).

    Positions are scanned once regardless of benchmark size. A benchmark of up to `block_words` words is broadcast.
    A larger one stays on the executors, and each n-gram is routed to the segments that contain its rarest term.
    """
    if window < 1 or slack < 0:
        raise ValueError("need window >= 1 and slack >= 0")
    texts_df = benchmark_df.select(col("item_id").cast("string"), "text")
    items_df = map_batches(
        texts_df, _tokenize_items, "item_id string, words array<long>"
    ).filter(size("words") > 0)
    items_df = materialize(
        items_df.withColumn("item", monotonically_increasing_id()), "benchmark-items"
    )
    if (items_df.agg(F.sum(size("words"))).first()[0] or 0) <= block_words:
        blocks = list(
            _iter_phrase_blocks(
                items_df.select("item_id", "words").collect(), window, block_words
            )
        )
        return map_batches(
            index_df,
            partial(_match_all_segments, blocks=blocks, slack=slack),
            _MATCH_SCHEMA,
        )
    combined_df = index_df.unionByName(
        _route_to_segments(index_df, items_df, window), allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("segment").sortWithinPartitions(
        "segment", isnotnull("words")
    )
    return map_batches(
        sorted_df,
        partial(_match_routed, window=window, slack=slack, limit=block_words),
        _MATCH_SCHEMA,
    )


def build_contamination_report(index_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words in any match), `item_ids` and `contaminated` for each indexed row.

    Null or wordless document and item texts count as zero words, and long texts are never truncated.
    Every row is reported, including those with a null or duplicate id. Duplicate item ids are listed once; an item
    with a null id counts towards `n_hit` but is not listed. Other columns are ignored. An empty corpus gives an
    empty report, and an empty benchmark leaves all documents uncontaminated.
    """
    docs_df = index_df.select(inline(arrays_zip("documents", "word_counts"))).toDF(
        "document", "n_words"
    )
    hits_df = matches_df.groupBy("document").agg(
        _span_union_length(sort_array(collect_set(struct("start", "end")))).alias(
            "n_hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return docs_df.join(
        materialize(hits_df, "benchmark-hits"), "document", "left"
    ).select(
        "document.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        isnotnull("n_hit").alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, slack: int = 0
) -> DataFrame:
    """Return the rows that match no benchmark n-gram, keeping all columns."""

    def find_contaminated_keys() -> DataFrame:
        return (
            find_matches(build_index(docs_df), benchmark_df, window, slack)
            .select("document")
            .distinct()
        )

    contaminated_df = materialize_step(
        docs_df.sparkSession, "contaminated", find_contaminated_keys
    )
    return filter_by_key(docs_df, document_key(), contaminated_df, "left_anti")


def _span_union_length(spans: Column) -> Column:
    """Return the total length of the union of sorted spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        length = acc["size"] + max_end - greatest(acc["reach"], span["start"])
        return struct(length.alias("size"), max_end.alias("reach"))

    zero = lit(0).cast("long")
    return aggregate(
        spans, struct(zero.alias("size"), zero.alias("reach")), merge_span
    )["size"]


def _route_to_segments(
    index_df: DataFrame, items_df: DataFrame, window: int
) -> DataFrame:
    """Route each run of n-grams with the same rarest term to the segments containing that term.

    Returns `segment`, `item_id` and `words`, the passage that the run covers.
    """
    words_df = items_df.select("item", posexplode("words").alias("place", "term"))
    index_terms_df = map_batches(
        index_df.select("segment", "terms"),
        _unpack_terms,
        "segment long, terms array<long>",
    )
    index_terms_df = index_terms_df.select("segment", explode("terms").alias("term"))
    term_segments_df = materialize(
        index_terms_df.join(
            materialize(words_df.select("term").distinct(), "terms"), "term"
        ),
        "term-segments",
    )
    frequencies_df = words_df.join(
        materialize(term_segments_df.groupBy("term").count(), "term-spread"),
        "term",
        "left",
    )

    window_spec = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    rarest_term = F.min(struct(coalesce("count", lit(0)), "place", "term")).over(
        window_spec
    )
    ngrams_df = frequencies_df.withColumns(
        {"rarest": rarest_term, "size": count("*").over(window_spec)}
    )
    runs = ngrams_df.filter((col("size") == window) | (col("place") == 0)).groupBy(
        "item", "rarest"
    )
    runs = runs.agg(
        struct(
            "rarest.term", F.min("place").alias("first"), count("*").alias("windows")
        ).alias("run")
    )

    def extract_passage(run: Column) -> Column:
        return struct(
            run["term"], F.slice("words", run["first"] + 1, run["windows"] + window - 1)
        )

    item_runs_df = items_df.join(
        runs.groupBy("item").agg(collect_list("run").alias("runs")), "item"
    )
    passages_df = item_runs_df.select(
        "item_id", inline(transform("runs", extract_passage))
    ).toDF("item_id", "term", "words")
    return (
        materialize(passages_df, "stretches")
        .join(term_segments_df, "term")
        .drop("term")
    )


def _iter_phrase_blocks(
    items: Iterable[tuple[str | None, list[int]]], window: int, block_words: int
) -> Iterator[Phrases]:
    ids, words, num_words = [], [], 0
    for item_id, hashes in items:
        ids.append(item_id)
        words.append(np.array(hashes, np.int64).view(np.uint64))
        num_words += len(hashes)
        if num_words >= block_words:
            yield Phrases(ids, words, window)
            ids, words, num_words = [], [], 0
    if ids:
        yield Phrases(ids, words, window)


def _tokenize_items(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            words = split_words(texts, NON_ALPHANUMERIC)
            columns = [
                batch["item_id"][row_slice],
                to_list_array(words.offsets, words.hashes.view(np.int64)),
            ]
            yield pa.record_batch(columns, names=["item_id", "words"])


def _unpack_terms(batches: Batches) -> Batches:
    for batch in batches:
        yield batch.set_column(
            1, "terms", to_list_array(*unpack_binary_array(batch["terms"], np.int64))
        )


def _build_segments(batches: Batches, segment_bytes: int) -> Batches:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"], segment_bytes):
            words = split_words(texts, NON_ALPHANUMERIC)
            doc_columns = [
                to_list_array([0, len(texts)], values)
                for values in (batch["document"][row_slice], words.counts)
            ]
            postings = [
                pack_binary_array(np.array([0, len(field)]), field)
                for field in Postings.invert(words.hashes)
            ]
            yield pa.record_batch(
                [*doc_columns, *postings],
                names=["documents", "word_counts", *Postings._fields],
            )


def _match_all_segments(batches: Batches, blocks: list[Phrases], slack: int) -> Batches:
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from _search_segment(batch[row_idx : row_idx + 1], blocks, slack)


def _match_routed(batches: Batches, window: int, slack: int, limit: int) -> Batches:
    """Search each segment for its routed passages in blocks of `limit` words.

    The input must be sorted so that each segment's index row directly precedes its passages.
    """

    def split_by_segment() -> Batches:
        for batch in batches:
            starts = np.flatnonzero(
                run_start_mask(batch["segment"].to_numpy())
            ).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    for _, chunks in groupby(
        split_by_segment(), key=lambda chunk: chunk["segment"][0].as_py()
    ):
        first_chunk = next(chunks)
        columns = (
            chunk.select(["item_id", "words"]).to_pydict().values()
            for chunk in chain([first_chunk[1:]], chunks)
        )
        passages = (passage for ids, words in columns for passage in zip(ids, words))
        yield from _search_segment(
            first_chunk[:1], _iter_phrase_blocks(passages, window, limit), slack
        )


def _search_segment(
    row: pa.RecordBatch, blocks: Iterable[Phrases], slack: int
) -> Batches:
    postings = Postings.from_bytes(
        *(row[name][0].as_buffer() for name in Postings._fields)
    )
    segment = IndexSegment(postings, row["word_counts"][0].values.to_numpy())
    for phrases in blocks:
        doc_indices, item_indices, starts, ends = segment.search(phrases, slack)
        columns = [
            row["documents"][0].values.take(doc_indices),
            pa.array(phrases.item_ids, pa.string()).take(item_indices),
            starts,
            ends,
        ]
        yield pa.record_batch(columns, names=["document", "item_id", "start", "end"])
