"""Harmonic bin packing of tokenised documents into training sequences.

A piece with a length in (capacity / (k + 1), capacity / k] belongs to size class k, and a sequence of
that class holds exactly k pieces. Partitions are independent, so each task tokenises and packs its
own input without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from gridtally.llm.ragged import (
    MEGABYTE,
    lengths_to_offsets,
    pack_binary_array,
    iter_text_slices,
)
from gridtally.llm.token_ids import BatchEncoder
from gridtally.llm.workers import map_batches

_PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "size_class",
)
_SEQUENCES_PER_BATCH = 1024
_PARTITION_SHIFT = 33


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs pieces into sequences of `capacity` tokens using `classes` size classes.

    A document is split further while its last piece would need more padding than `max_padding` times
    the document's token count. Set it to infinity to split only documents that exceed the capacity.
    """

    capacity: int = 2048
    classes: int = 32
    max_padding: float = 0.02

    def __post_init__(self):
        if not 1 <= self.classes <= self.capacity or self.max_padding < 0:
            raise ValueError("need 1 <= classes <= capacity and max_padding >= 0")

    def size_class(self, length: int) -> int:
        """Return how many pieces of this length fit in a sequence. The last class also covers all shorter pieces."""
        return min(self.capacity // length, self.classes)

    def cut(self, num_tokens: int) -> Iterator[int]:
        """Yield the piece lengths for a document. Every piece but the last exactly fills a slot of its size class."""
        num_full, remaining = divmod(num_tokens, self.capacity)
        yield from [self.capacity] * num_full
        while remaining:
            k = self.size_class(remaining)
            fits = (
                k == self.classes
                or self.capacity // k - remaining <= self.max_padding * num_tokens
            )
            length = remaining if fits else self.capacity // (k + 1)
            yield length
            remaining -= length

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Group pieces into sequences, with one open sequence per class. The last class uses next-fit packing."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        last_class_tokens = 0
        for piece in pieces:
            k = self.size_class(piece.length)
            if k == self.classes:
                if last_class_tokens + piece.length > self.capacity:
                    yield open_bins.pop(k)
                    last_class_tokens = 0
                last_class_tokens += piece.length
            open_bins[k].append(piece)
            if len(open_bins[k]) == k < self.classes:
                yield open_bins.pop(k)
        yield from self._first_fit(
            piece for open_bin in open_bins.values() for piece in open_bin
        )

    def _first_fit(self, remaining_pieces: Iterable[Piece]) -> list[list[Piece]]:
        """Repack the sequences still open at the end of a partition with first-fit decreasing to reduce padding."""
        bins: list[list[Piece]] = []
        free_space: list[int] = []
        for piece in sorted(remaining_pieces, key=lambda piece: -piece.length):
            bin_index = next(
                (i for i, free in enumerate(free_space) if free >= piece.length),
                len(bins),
            )
            if bin_index == len(bins):
                bins.append([])
                free_space.append(self.capacity)
            bins[bin_index].append(piece)
            free_space[bin_index] -= piece.length
        return bins


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenise documents with a `tokenizers` file, append `eos_id` to each, and pack them into sequences.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens` tokens,
    `sequence_id`, `offset` in that sequence, `size_class`, and the token `ids` as little-endian uint32.
    Sequence ids are unique but not consecutive, and depend on how the input is partitioned.

    A null or empty text produces only the EOS token, and a long text is split into as many pieces as needed.
    Every row is treated as a separate document, even with a null or duplicate id. Pieces of equal length are
    placed in input order. Other columns are ignored. Empty input gives an empty result.
    """
    encoder = BatchEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            batches, key=lambda batch: batch["partition"][0].as_py()
        ):
            sequences = enumerate(
                packer.fill(_iter_pieces(partition_batches, encoder, eos_id, packer)),
                partition_id << _PARTITION_SHIFT,
            )
            while chunk := list(islice(sequences, _SEQUENCES_PER_BATCH)):
                yield _build_piece_batch(chunk, packer)

    schema = ", ".join(f"{name} long" for name in _PIECE_COLUMNS) + ", ids binary"
    # Use the input's partition id: unlike the task's, it stays unique if the result is coalesced.
    docs_with_partition = docs.select(
        col("doc_id").cast("long"), "text", spark_partition_id().alias("partition")
    )
    return map_batches(docs_with_partition, pack_batches, schema)


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence for a data loader, with padded `ids`, `n_tokens` and the piece `boundaries`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        rpad(concatenated_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("boundaries"),
    )


def _iter_pieces(
    batches: Iterator[pa.RecordBatch],
    encoder: BatchEncoder,
    eos_id: int,
    packer: HarmonicPacker,
) -> Iterator[Piece]:
    eos = np.array([eos_id], "<u4")
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], 16 * MEGABYTE):
            for doc_id, text_ids in zip(
                batch["doc_id"][rows].to_pylist(), encoder.encode(texts)
            ):
                ids, start = np.concatenate([text_ids, eos]), 0
                for length in packer.cut(len(ids)):
                    yield Piece(
                        doc_id, start, length, len(ids), ids[start : start + length]
                    )
                    start += length


def _build_piece_batch(
    sequences: list[tuple[int, list[Piece]]], packer: HarmonicPacker
) -> pa.RecordBatch:
    rows, id_arrays = [], []
    for sequence_id, pieces in sequences:
        offset = 0
        for doc_id, start, length, doc_tokens, piece_ids in pieces:
            rows.append(
                (
                    doc_id,
                    start,
                    length,
                    doc_tokens,
                    sequence_id,
                    offset,
                    packer.size_class(length),
                )
            )
            id_arrays.append(piece_ids)
            offset += length
    columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
    packed = pack_binary_array(
        lengths_to_offsets([len(ids) for ids in id_arrays]), np.concatenate(id_arrays)
    )
    return pa.record_batch([*columns, packed], names=[*_PIECE_COLUMNS, "ids"])
