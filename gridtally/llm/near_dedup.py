"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated, regardless of the number of copies.
2. Each distinct set is indexed by its (coordinate, value) keys, and posting list lengths are computed.
3. Prefix filtering: two signatures that match in T of K coordinates share a key in their prefixes (their
   K - T + 1 rarest keys). A set whose prefix has only unique keys cannot match, which prunes most of a corpus.
4. Posting lists with the same first member form a neighbourhood. Each task processes one bounded block of a
   neighbourhood: it counts collisions, verifies candidates on the full sets, and returns a spanning forest
   rather than all pairs. Each pair is assigned to the neighbourhood of the first list both prefixes share.
5. A multi-block neighbourhood usually resolves to one component, so clusters of near duplicates scale linearly.
   Otherwise, an exact bound from `rare_shingles` determines which blocks still need comparing. No candidate is
   dropped, and pages that only share a template also scale linearly.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from gridtally.llm.components import connected_components
from gridtally.llm.frames import filter_by_key
from gridtally.llm.minhash import MinHash
from gridtally.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    pack_binary_array,
    iter_text_slices,
)
from gridtally.llm.rare_shingles import plan_block_comparisons, rare_prefixes
from gridtally.llm.workers import map_batches
from gridtally.sources.scratch import materialize, materialize_step

# Shingles per unit of block capacity. Every document uses at least one unit.
_SHINGLES_PER_PLACE = 4096
_LINKS_PER_BATCH = 10_000


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 128
) -> DataFrame:
    """Cluster near-duplicate documents transitively. `block_size` limits task size without affecting the result.

    Text is split on ASCII whitespace, with A-Z lowercased. Returns one row per input row with `doc_id`,
    `n_shingles`, `component_id` (the smallest id in the cluster) and `kept` (whether the row has that id).

    The similarity threshold is inclusive. Null texts and texts without words never match, and long texts are not
    truncated. Rows with the same id count as one document, which matches whatever any of its texts matches. Rows
    with a null id never match, have a null component and are kept. Other columns are ignored. Empty input gives
    an empty result.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")

    def cluster_documents() -> DataFrame:
        schema = "doc_id long, n_shingles long, digest binary, signature array<long>"
        sketches = materialize(
            map_batches(docs, partial(_sketch_batches, minhash=minhash), schema),
            "sketches",
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        distinct_sets = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        distinct_sets = materialize(
            distinct_sets.withColumn("set_id", monotonically_increasing_id()),
            "distinct-sets",
        )
        duplicate_edges = valid_sketches.join(
            distinct_sets.filter("copies > 1"), "digest"
        ).select("doc_id", "first_id")
        candidates = _with_shingles(
            _build_prefixes(distinct_sets, minhash), docs, minhash
        )
        components = _find_components(candidates, duplicate_edges, minhash, block_size)
        component_id = coalesce("component_id", "doc_id")
        return sketches.join(components, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            isnull("component_id").alias("kept"),
        )

    return materialize_step(docs.sparkSession, "near-duplicates", cluster_documents)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with all columns, deduplicated by id and text."""
    id_counts = (
        find_near_duplicates(docs, minhash).dropna().groupBy("doc_id", "kept").count()
    )
    dropped_or_repeated = materialize(
        id_counts.filter("NOT kept OR count > 1"), "dropped-copies"
    )
    unique_docs = filter_by_key(
        docs, col("doc_id"), dropped_or_repeated.select("doc_id"), "left_anti"
    )
    repeated_ids = dropped_or_repeated.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = filter_by_key(docs, col("doc_id"), repeated_ids, "left_semi")
    return unique_docs.unionByName(repeated_docs.dropDuplicates(["doc_id", "text"]))


def _build_prefixes(distinct_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the candidate sets, each with a `prefix` listing its shared `key`s and their posting list `head`s."""
    postings = distinct_sets.select("set_id", explode("signature").alias("key"))
    posting_lists = postings.groupBy("key").agg(
        count("*").alias("length"), F.min("set_id").alias("head")
    )
    # Materialize first, because Spark only splits a skewed key when both join inputs are plain relations.
    shared_keys = materialize(posting_lists.filter("length > 1"), "posting-lists")
    rarest_first = sort_array(collect_list(struct("length", "key", "head")))
    keys_by_set = (
        postings.join(shared_keys, "key")
        .groupBy("set_id")
        .agg(rarest_first.alias("keys"))
    )
    prefix = F.slice("keys", 1, F.size("keys") - minhash.min_matches + 1)
    prefixes = keys_by_set.filter(F.size("keys") >= minhash.min_matches).join(
        distinct_sets, "set_id"
    )
    columns = (
        "set_id",
        col("first_id").alias("doc_id"),
        "digest",
        prefix.alias("prefix"),
    )
    return materialize(prefixes.select(*columns), "prefixes")


def _with_shingles(prefixes: DataFrame, docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Add shingle sets to the candidates. Sets are larger than the texts, so they are recomputed, not stored for all."""
    texts = filter_by_key(
        docs, col("doc_id"), prefixes.select("doc_id"), "left_semi"
    ).select("text")
    shingle_sets = map_batches(
        texts,
        partial(_build_shingle_batches, minhash=minhash),
        "digest binary, shingles binary",
    )
    size = expr("length(shingles) DIV 8")
    size_columns = {
        "size": size,
        "places": greatest(size / _SHINGLES_PER_PLACE, lit(1.0)),
    }
    candidates = (
        shingle_sets.dropDuplicates(["digest"])
        .join(prefixes, "digest")
        .withColumns(size_columns)
    )
    return materialize(candidates.drop("digest"), "candidates")


def _find_components(
    candidates: DataFrame, duplicate_edges: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    members = candidates.withColumn(
        "neighbourhood", explode(array_distinct("prefix.head"))
    )
    sizes = members.groupBy("neighbourhood").agg(
        (F.sum("places") / block_size).alias("blocks")
    )
    oversized = materialize(sizes.filter("blocks > 2"), "crowded")

    # Hash each member of an oversized neighbourhood into two half-size blocks, so the overlap connects near duplicates.
    num_blocks = coalesce(ceil(4 * col("blocks")), lit(1))
    block_ids = array(
        *[
            pmod(xxhash64("set_id", "neighbourhood", lit(seed)), num_blocks)
            for seed in (1, 2)
        ]
    )
    blocked = members.join(oversized, "neighbourhood", "left").withColumn(
        "label", col("doc_id")
    )
    blocked = blocked.withColumn("block", explode(array_distinct(block_ids)))
    components = connected_components(
        _block_links(blocked, minhash).union(duplicate_edges)
    )
    if oversized.isEmpty():
        return components

    unresolved = materialize(
        _find_unresolved_sets(
            members.join(oversized, "neighbourhood", "left_semi"), components
        ),
        "undecided",
    )
    if unresolved.isEmpty():
        return components
    shingle_sets = candidates.drop("prefix").join(unresolved, "set_id")
    prefixes = rare_prefixes(shingle_sets, minhash.min_percent)
    block_members = (
        plan_block_comparisons(prefixes, shingle_sets, block_size)
        .join(prefixes, "set_id")
        .join(shingle_sets, "set_id")
    )
    extra_links = materialize(_block_links(block_members, minhash), "further-links")
    return (
        components
        if extra_links.isEmpty()
        else connected_components(extra_links.union(components))
    )


def _find_unresolved_sets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the `set_id` and component `label` of sets in neighbourhoods that span multiple components."""
    labelled = members.join(components, "doc_id", "left").withColumn(
        "label", coalesce("component_id", "doc_id")
    )
    mixed = (
        labelled.groupBy("neighbourhood")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    return (
        labelled.join(materialize(mixed, "mixed"), "neighbourhood")
        .select("set_id", "label")
        .distinct()
    )


def _block_links(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Link matching labels within each block of each neighbourhood. Most blocks are tiny, so they are streamed."""
    owned = transform("prefix.head", lambda head: head == col("neighbourhood")).alias(
        "owned"
    )
    rows = members.select(
        "neighbourhood", "block", "label", "prefix.key", owned, "shingles"
    )
    sorted_rows = rows.repartition("neighbourhood", "block").sortWithinPartitions(
        "neighbourhood", "block"
    )
    return map_batches(
        sorted_rows,
        partial(_build_link_batches, minhash=minhash),
        "label long, merged long",
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = [
            (len(shingles), _hash_shingles(shingles), minhash.signature(shingles))
            for shingles in minhash.shingle_sets(batch["text"])
        ]
        sizes, digests, signatures = zip(*sketches)
        signature_array = to_list_array(
            np.arange(len(batch) + 1) * minhash.coordinates, np.concatenate(signatures)
        )
        columns = [batch["doc_id"], pa.array(sizes), pa.array(digests), signature_array]
        yield pa.record_batch(
            columns, names=["doc_id", "n_shingles", "digest", "signature"]
        )


def _build_shingle_batches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            shingle_sets = list(minhash.shingle_sets(texts))
            packed = pack_binary_array(
                lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
                np.concatenate(shingle_sets),
            )
            yield pa.record_batch(
                [
                    pa.array([_hash_shingles(shingles) for shingles in shingle_sets]),
                    packed,
                ],
                names=["digest", "shingles"],
            )


def _hash_shingles(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _build_link_batches(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    def iter_links() -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, block in groupby(rows, key=lambda row: row[:2]):
            _, _, labels, prefixes, owned, packed_sets = zip(*block)
            if len(set(labels)) > 1:
                merged = minhash.link(
                    labels,
                    prefixes,
                    owned,
                    [np.frombuffer(packed, np.uint64) for packed in packed_sets],
                )
                yield from {
                    (old, new)
                    for old, new in zip(labels, merged.tolist())
                    if old != new
                }

    links = iter_links()
    while chunk := list(islice(links, _LINKS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*chunk)],
            names=["label", "merged"],
        )
