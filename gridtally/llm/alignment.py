"""Byte-level token alignment between two tokenizers, for cross-tokenizer distillation.

`align_tokens` links the tokens of each text, `count_pairs` counts the linked id pairs over a corpus, and `score_links`
scores how common each text's links are. Only the pair counts are shuffled, and the vocabulary sizes bound their number.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from gridtally.llm.byte_tokens import (
    ByteTokenizer,
    WordCache,
    TokenBatch,
    encode_with_tokenizers,
)
from gridtally.llm.frames import unique_column_name, with_struct_fields
from gridtally.llm.lockstep import (
    TokenLinks,
    build_id_labels,
    format_groups,
    merge_in_lockstep,
    count_pair_codes,
)
from gridtally.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)
from gridtally.llm.workers import Batches, map_batches, map_column, map_texts
from gridtally.sources.scratch import materialize

_ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, pair_links binary"
_POSITIONS_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, link_a array<int>, link_b array<int>"
)
_SCORES_SCHEMA = (
    "n_best long, count_sum long, rare array<struct<pair: long, links: long>>"
)


class TokenAligner:
    """Aligns two tokenizers, A and B, each loaded from a byte-level `tokenizers` file or a SentencePiece model."""

    def __init__(self, a_path: str, b_path: str):
        self._tokenizers = ByteTokenizer.load(a_path), ByteTokenizer.load(b_path)
        self._a_size, self.b_size = (
            len(tokenizer.spellings) for tokenizer in self._tokenizers
        )
        self.pair_type = np.min_scalar_type(self._a_size * self.b_size)

    @cached_property
    def _labels(self) -> pa.Array:
        return build_id_labels(max(self._a_size, self.b_size))

    @cached_property
    def _known(self) -> WordCache:
        return WordCache(self._tokenizers)

    def align(self, texts: pa.Array, positions: bool = False) -> pa.Array:
        """Compute the output fields of `align_tokens` for a batch of texts."""
        chunks = []
        for a, b in encode_with_tokenizers(texts, self._known):
            fields = dict(self._fields(a, b, merge_in_lockstep(a, b), positions))
            chunks.append(
                pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )
        return pa.concat_arrays(chunks)

    def _fields(
        self, a: TokenBatch, b: TokenBatch, links: TokenLinks, positions: bool
    ) -> Iterator[tuple[str, pa.Array]]:
        link_offsets = np.searchsorted(links.a, a.offsets.astype(links.a.dtype))
        group_offsets = np.searchsorted(np.flatnonzero(links.cut), link_offsets)
        for name, offsets in (
            ("a", a.offsets),
            ("b", b.offsets),
            ("groups", group_offsets),
            ("links", link_offsets),
        ):
            yield f"n_{name}", pa.array(np.diff(offsets))
        yield "groups", format_groups(a, b, links, self._labels)
        pair_codes = a.ids.take(links.a).astype(np.int64) * self.b_size + b.ids.take(
            links.b
        )
        offsets, pairs, link_counts = count_pair_codes(
            pair_codes, link_offsets, self._a_size * self.b_size
        )
        yield "pairs", pack_binary_array(offsets, pairs.astype(self.pair_type))
        yield "pair_links", pack_binary_array(offsets, link_counts.astype(np.uint32))
        if positions:
            yield from (
                ("a_ids", to_list_array(a.offsets, a.ids)),
                ("b_ids", to_list_array(b.offsets, b.ids)),
            )
            for name, tokens, batch_indices in ("link_a", a, links.a), (
                "link_b",
                b,
                links.b,
            ):
                local_indices = batch_indices - np.repeat(
                    tokens.offsets[:-1], np.diff(link_offsets)
                )
                yield name, to_list_array(link_offsets, local_indices.astype(np.int32))


def align_tokens(
    docs: DataFrame, aligner: TokenAligner, positions: bool = False
) -> DataFrame:
    """Encode each `text`, prefixed with a space, with both tokenizers, and link the tokens whose byte spans overlap.

    Shared token boundaries split a text into groups. Adds the counts `n_a`, `n_b`, `n_groups` and `n_links`;
    `groups`, the ids as `a1,a2|b1;a3|b2,b3`; and, packed as binary, the distinct `pairs` (A id * `b_size` + B id) and
    their link counts, `pair_links`. With `positions`, it also adds the arrays `a_ids` and `b_ids`, and each link's
    indices into them as `link_a` and `link_b`.

    Special-token strings are treated as plain text. A text that is null or empty, or that either tokenizer doesn't
    encode losslessly, has no tokens and empty `groups`. Long texts are not truncated. All rows, including duplicates,
    and other columns are preserved; empty input gives empty output.
    """
    schema = (
        f"{_ALIGNMENT_SCHEMA}, {_POSITIONS_SCHEMA}" if positions else _ALIGNMENT_SCHEMA
    )
    return with_struct_fields(
        docs, map_texts(docs, lambda texts: aligner.align(texts, positions), schema)
    )


def count_pairs(aligned: DataFrame, aligner: TokenAligner) -> DataFrame:
    """Count the `documents` that link each (`a_id`, `b_id`) pair, and flag the most frequent B id per A id as `best`.

    Every row of `aligned` counts as a document, including duplicates. Tied B ids are all flagged as best.
    """
    pair_type = aligner.pair_type

    def count_batch_pairs(batches: Batches) -> Batches:
        for batch in batches:
            pairs, doc_counts = np.unique(
                unpack_binary_array(batch["pairs"], pair_type)[1], return_counts=True
            )
            yield pa.record_batch(
                {"pair": pairs.astype(np.int64), "documents": doc_counts}
            )

    partial_counts = map_batches(
        aligned.select("pairs"), count_batch_pairs, "pair long, documents long"
    )
    id_cols = expr(f"pair DIV {aligner.b_size}").alias("a_id"), (
        col("pair") % aligner.b_size
    ).alias("b_id")
    counts = partial_counts.groupBy(*id_cols).agg(F.sum("documents").alias("documents"))
    return counts.withColumn(
        "best", col("documents") == F.max("documents").over(Window.partitionBy("a_id"))
    )


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    aligner: TokenAligner,
    max_broadcast: int = 1_000_000,
) -> DataFrame:
    """Replace `pairs` and `pair_links` with the scores `n_best` and `count_sum`.

    `n_best` counts the links whose pair is `best`, and `count_sum` sums the document count of each link's pair.
    `counts` comes from `count_pairs`, possibly on another corpus; missing pairs contribute zero. The `max_broadcast`
    most frequent pairs, which would be the hot keys of a join, are looked up in each task. The rest are joined.
    """
    pair_code = (col("a_id") * aligner.b_size + col("b_id")).alias("pair")
    counts = materialize(
        counts.select(pair_code, col("best").cast("long"), "documents"), "pair-counts"
    )
    can_broadcast_all = counts.count() <= max_broadcast
    frequent_pairs = (
        counts
        if can_broadcast_all
        else counts.orderBy(desc("documents"), "pair").limit(max_broadcast)
    )
    scores_col, row_id_col, rare_scores_col = (
        unique_column_name(aligned, name) for name in ("scores", "row", "rest")
    )
    scored = aligned.withColumn(
        scores_col,
        _lookup_pair_scores(aligned, frequent_pairs.toArrow(), aligner.pair_type),
    )
    scored = scored.drop("pairs", "pair_links")
    totals = {name: col(scores_col)[name] for name in ("n_best", "count_sum")}
    if not can_broadcast_all:
        scored = materialize(
            scored.withColumn(row_id_col, monotonically_increasing_id()),
            "partly-scored",
        )
        rare_pairs = scored.select(row_id_col, inline(col(scores_col)["rare"])).join(
            counts, "pair"
        )
        sums = (
            F.sum(col("links") * col(value_col)).alias(name)
            for name, value_col in zip(totals, ("best", "documents"))
        )
        scored = scored.join(
            rare_pairs.groupBy(row_id_col).agg(struct(*sums).alias(rare_scores_col)),
            row_id_col,
            "left",
        )
        totals = {
            name: total + coalesce(col(rare_scores_col)[name], lit(0))
            for name, total in totals.items()
        }
    return scored.withColumns(totals).drop(scores_col, row_id_col, rare_scores_col)


def _lookup_pair_scores(
    aligned: DataFrame, lookup_table: pa.Table, pair_type: np.dtype
) -> Column:
    """Score each row against the pairs in `lookup_table`, and return its unmatched pairs as `rare`."""
    index = pd.Index(lookup_table["pair"].to_numpy().astype(pair_type))
    # get_indexer returns -1 for an unmatched pair, which selects the zero appended here.
    value_arrays = [
        np.append(lookup_table[name].to_numpy(), 0) for name in ("best", "documents")
    ]

    def score_batch(batch: pa.Array) -> pa.Array:
        offsets, pairs = unpack_binary_array(batch.field("pairs"), pair_type)
        link_counts = unpack_binary_array(batch.field("pair_links"), np.uint32)[1]
        indices = index.get_indexer(pairs)
        sums = [
            np.diff(lengths_to_offsets(values.take(indices) * link_counts)[offsets])
            for values in value_arrays
        ]
        unmatched = np.flatnonzero(indices < 0)
        rare_pairs = pa.record_batch(
            {
                "pair": pairs[unmatched].astype(np.int64),
                "links": link_counts[unmatched].astype(np.int64),
            }
        )
        columns = [
            *sums,
            to_list_array(
                np.searchsorted(unmatched, offsets), rare_pairs.to_struct_array()
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_best", "count_sum", "rare"])

    return map_column(
        aligned, struct("pairs", "pair_links"), score_batch, _SCORES_SCHEMA
    )
