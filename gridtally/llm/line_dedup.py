"""Passage-level deduplication by hashing paragraphs, lines, sentences or phrases.

Only digests and offsets are shuffled to find duplicates; the texts are then scanned again to remove them.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Iterator
from functools import partial
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    encode,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from gridtally.llm.frames import let, unique_column_name
from gridtally.llm.ragged import ranges, run_start_mask, iter_text_slices
from gridtally.llm.words import (
    NON_ALPHANUMERIC,
    WHITESPACE,
    TokenizedTexts,
    hash_sequences,
    mix64,
    split_words,
)
from gridtally.llm.workers import map_batches
from gridtally.sources.scratch import materialize, materialize_step

TextUnit = Literal["paragraph", "line", "sentence", "phrase"]

_DOCUMENT_KEY_COLUMNS = ("rank", "text_hash")
_UNIT_SCHEMA = "digest long, rank long, text_hash long, first_word int, words int, start int, end int, beaten boolean"
_MAX_RANK = 2**63 - 1
# Shorter sentences repeat by chance, so they are merged with the following text on the same line.
_MIN_SENTENCE_WORDS = 4
# With this limit, any duplicate of over 50 words has at least 20 words in complete phrases, regardless of alignment.
_MAX_PHRASE_WORDS = 14
# Shorter phrases are hashed together with adjacent words from the same sentence.
_MIN_COMPARED_WORDS = 8


def remove_repeated_units(
    docs: DataFrame, unit: TextUnit = "phrase", min_words: int = 20
) -> DataFrame:
    """Deduplicate units of text, keeping the first occurrence of each by `doc_id` and then position.

    A paragraph ends at a blank line and a line at a line feed. `sentence` also splits a line after each sentence
    of four or more words. `phrase` further splits long sentences at content-defined boundaries.
    Units are compared by a 64-bit digest of their lowercased words, ignoring ASCII punctuation and whitespace.
    Adjacent duplicates are merged and removed only if they total at least `min_words`, which preserves common
    phrases. With the defaults, every verbatim duplicate of over 50 words is removed, except for at most 17 words at
    its start and 14 at its end.

    Adds `clean_text`, `n_removed_words` and `removed_spans` (`start` and exclusive `end`, in code points of the
    original text). Null texts and texts without words are unchanged, and there is no length limit. Null ids rank
    last, and texts with the same id are ordered by hash. Rows with the same id and text count as one document and
    get the same result. Other columns pass through. Empty input produces empty output.
    """
    if unit not in TextUnit.__args__:
        raise ValueError(f"unit must be one of {TextUnit.__args__}")
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_RANK))
    doc_key = (rank.alias("rank"), xxhash64("text").alias("text_hash"))
    units = map_batches(
        docs.select(*doc_key, "text"),
        partial(_build_unit_batches, unit=unit),
        _UNIT_SCHEMA,
    )
    removals = materialize_step(
        docs.sparkSession,
        "repeated-units",
        lambda: _find_removable_spans(_find_duplicate_units(units), min_words),
    )

    temp_name = unique_column_name(docs, "cuts")
    removal = col(temp_name)
    join_cond = [
        key == removal[field] for key, field in zip(doc_key, _DOCUMENT_KEY_COLUMNS)
    ]
    spans = coalesce(removal["spans"], array())
    new_cols = {
        "clean_text": _remove_spans(col("text"), spans),
        "n_removed_words": coalesce(removal["words"], lit(0)),
        "removed_spans": spans,
    }
    return (
        docs.join(removals.select(struct("*").alias(temp_name)), join_cond, "left")
        .withColumns(new_cols)
        .drop(temp_name)
    )


def _find_duplicate_units(units: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each digest. Using `min` allows partial aggregation before the shuffle."""
    units = materialize(units, "units")
    position = struct(*_DOCUMENT_KEY_COLUMNS, "first_word")
    candidates = units.where("NOT beaten")
    earliest = candidates.groupBy("digest").agg(
        F.min(position).alias("earliest"), count("*").alias("times")
    )
    # Materialize first, because Spark only splits a skewed key in a join of two plain inputs.
    repeated = candidates.join(
        materialize(earliest.where("times > 1"), "earliest"), "digest"
    )
    return (
        repeated.where(position > col("earliest"))
        .select(units.columns)
        .union(units.where("beaten"))
    )


def _find_removable_spans(duplicates: DataFrame, min_words: int) -> DataFrame:
    """Merge each document's adjacent or overlapping duplicates and return the spans of at least `min_words` words."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = duplicates.withColumn("after_gap", col("start") > prev_max_end)
    with_run_ids = with_gap_flags.withColumn(
        "run", count_if("after_gap").over(doc_window)
    )
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    word_count = F.max(col("first_word") + col("words")) - F.min("first_word")
    runs = with_run_ids.groupBy(*_DOCUMENT_KEY_COLUMNS, "run").agg(
        span.alias("span"), word_count.alias("words")
    )
    spans = sort_array(collect_list("span")).alias("spans")
    return (
        runs.where(col("words") >= min_words)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(spans, F.sum("words").alias("words"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` from `text`. Slices a fixed-width UTF-32 copy, as each string slice would scan from the start."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text))

    def join_segments(utf32_bytes: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            segment_bytes = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), segment_bytes), "UTF-32")

        return array_join(zip_with(starts, ends, decode_segment), "")

    return when(size(spans) == 0, text).otherwise(
        let(encode(text, "UTF-32"), join_segments)
    )


def _build_unit_batches(
    batches: Iterator[pa.RecordBatch], unit: TextUnit
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's units. A run of in-batch duplicates becomes one `beaten` row and skips the global dedup."""
    for batch in batches:
        keys = np.column_stack(
            [batch[name].to_numpy() for name in _DOCUMENT_KEY_COLUMNS]
        )
        sorted_keys, first_rows = np.unique(keys, axis=0, return_index=True)
        parts = [
            _split_units(texts, rows.start, unit)
            for rows, texts in iter_text_slices(batch["text"].take(first_rows))
        ]
        digest, row, first_word, sizes, start, end = (
            np.concatenate(column) for column in zip(*parts)
        )
        is_duplicate = pd.Index(digest).duplicated()
        run_first = np.flatnonzero(
            ~is_duplicate | run_start_mask(is_duplicate) | run_start_mask(row)
        )
        run_last = np.append(run_first, len(row))[1:] - 1
        ranks, text_hashes = sorted_keys[row[run_first]].T
        digest_key = digest[run_first].view(np.int64)
        extents = (
            first_word[run_first],
            np.add.reduceat(sizes, run_first),
            start[run_first],
            end[run_last],
        )
        columns = [
            digest_key,
            ranks,
            text_hashes,
            *(values.astype(np.int32) for values in extents),
            is_duplicate[run_first],
        ]
        yield pa.record_batch(
            columns, names=[field.split()[0] for field in _UNIT_SCHEMA.split(", ")]
        )


def _split_units(
    texts: pa.Array, first_row: int, unit: TextUnit
) -> tuple[np.ndarray, ...]:
    """Return each unit's digest, row, first word, word count, start and end. Units cover their text without gaps."""
    words = split_words(pc.utf8_lower(texts), NON_ALPHANUMERIC)
    breaks = np.sort(
        np.concatenate([words.text_starts[:-1], _find_unit_boundaries(words, unit)])
    )
    bounds = np.append(np.searchsorted(words.starts, breaks), len(words.starts))
    if unit == "phrase":
        breaks = np.sort(
            np.concatenate(
                [breaks, words.starts[_find_phrase_breaks(words.hashes, bounds)]]
            )
        )
    word_offsets = np.searchsorted(words.starts, breaks)
    sizes = np.diff(word_offsets, append=len(words.starts))
    starts = breaks[sizes > 0]
    word_offsets = word_offsets[sizes > 0]
    sizes = sizes[sizes > 0]
    row = np.searchsorted(words.text_starts, starts, side="right") - 1
    first_word = word_offsets - words.offsets[row]
    starts[first_word == 0] = words.text_starts[row[first_word == 0]]
    ends = np.minimum(
        np.append(starts, len(words.data))[1:], words.text_starts[row + 1] - 1
    )

    continuation_bytes = np.flatnonzero(words.data >> 6 == 2)
    base, start, end = (
        pos - np.searchsorted(continuation_bytes, pos)
        for pos in (words.text_starts[row], starts, ends)
    )
    digest = _hash_units(words.hashes, word_offsets, sizes, bounds)
    return digest, row + first_row, first_word, sizes, start - base, end - base


def _find_phrase_breaks(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the word indices at which to split the sentences delimited by `bounds` into phrases.

    Every window of a sentence that exceeds the maximum phrase length is split at the word bigram with the lowest
    hash (winnowing). Unlike fixed-width chunking, this splits a passage the same way wherever it appears.
    """
    window_starts = ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - _MAX_PHRASE_WORDS, 0)
    )
    if not len(window_starts):
        return window_starts
    bigram_hashes = mix64(mix64(hashes[:-1]) + hashes[1:]).astype(np.uint32)
    min_positions = window_starts + sliding_window_view(
        bigram_hashes, _MAX_PHRASE_WORDS
    )[window_starts].argmin(axis=1)
    return min_positions[run_start_mask(min_positions)] + 1


def _hash_units(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Hash each unit. Short units are extended with context within `bounds`, and their offset in it is added."""
    upper_idx = np.searchsorted(bounds, starts, side="right")
    span_sizes = np.minimum(
        np.maximum(sizes, _MIN_COMPARED_WORDS),
        bounds[upper_idx] - bounds[upper_idx - 1],
    )
    span_starts = np.minimum(starts, bounds[upper_idx] - span_sizes)
    return hash_sequences(hashes[ranges(span_starts, span_sizes)], span_sizes) + (
        starts - span_starts
    ).view(np.uint64)


def _find_unit_boundaries(words: TokenizedTexts, unit: TextUnit) -> np.ndarray:
    """Return the byte offsets at which a new unit may start."""
    data = words.data
    line_starts = np.flatnonzero(data == ord("\n")) + 1
    if unit == "line":
        return line_starts
    if unit == "paragraph":
        return line_starts[~run_start_mask(np.searchsorted(words.starts, line_starts))]
    terminators = np.flatnonzero(
        (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    sentence_starts = terminators[np.isin(data[terminators + 1], list(WHITESPACE))] + 2
    candidates = np.sort(np.concatenate([line_starts, sentence_starts]))
    words_before = np.diff(np.searchsorted(words.starts, candidates), prepend=0)
    return np.concatenate(
        [line_starts, candidates[words_before >= _MIN_SENTENCE_WORDS]]
    )
