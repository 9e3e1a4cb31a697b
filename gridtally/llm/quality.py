"""Line-level quality filtering: remove non-prose lines, then flag documents that lost too much content.

All logic is per-document column expressions, so it needs no shuffle and no Python UDFs.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gridtally.llm.frames import let, with_struct_fields

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
_MENU_SEPARATORS = ("|", ">", "/", "»", "›", "·", "•")
# Sentence-ending punctuation in Latin, Chinese and Japanese, Indic, Arabic, Armenian, Ethiopic and Burmese scripts.
_SENTENCE_MARK_PATTERN = "[.!?…。！？।॥\N{ARABIC QUESTION MARK}\N{ARABIC FULL STOP}։።။]"
_SENTENCE_END_PATTERN = _SENTENCE_MARK_PATTERN + r"""["'”’»)\]]*\z"""

# Phrases typical of legal footers, consent banners and other site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Document-level thresholds, and the boilerplate phrases matched in lines under `short_line_words` words."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 40
    short_line_words: int = 20
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove the lines of `text` that fail a quality rule, then evaluate the document. Adds:

    - `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates of an earlier line) and `n_repeat_words`
      (words covered by a repeated n-gram), all computed on the original text;
    - `base_failed`: the document has too few words, or too many repeated words;
    - `clean_text`, `removed_lines` (zero-based `line`, and `rule`) and `lost_chars` (word characters removed);
    - `kept`: not `base_failed`, and at most `max_lost_percent` of the word characters were removed.

    Values exactly at a threshold pass. Blank lines are preserved. A null or empty text gets zero counts, an empty
    `clean_text` and is not kept. Runs in O(n log n) in the text length. All rows, including duplicates, and
    all other columns pass through; empty input gives empty output.
    """
    text = coalesce("text", lit(""))
    evaluated_lines = transform(
        split(text, "\n"), lambda line, index: _evaluate_line(line, index, rules)
    )
    metrics = let(
        evaluated_lines,
        lambda lines: let(
            flatten(lines["words"]), lambda words: _compute_metrics(lines, words, rules)
        ),
    )
    return with_struct_fields(
        docs, let(metrics, lambda doc_metrics: _with_quality_flags(doc_metrics, rules))
    )


def _evaluate_line(line: Column, line_index: Column, rules: QualityRules) -> Column:
    line_struct = struct(
        line.alias("text"),
        line_index.alias("line"),
        regexp_extract_all(line, lit(_WORD_PATTERN), 0).alias("words"),
        regexp_count(line, lit(f"[{_SYMBOLS}]")).alias("symbols"),
    )
    return let(
        line_struct,
        lambda parsed: parsed.withField("rule", _first_failed_rule(parsed, rules)),
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes them all."""
    text, words = line["text"], line["words"]
    n_words = size(words)
    is_short = n_words < rules.short_line_words
    n_separators = size(F.filter(words, lambda word: word.isin(*_MENU_SEPARATORS)))
    n_adjacent_repeats = size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    )
    boilerplate_pattern = "(?iu)" + (
        "|".join(map(re.escape, rules.boilerplate)) or "(?!)"
    )
    ends_sentence = get(words, n_words - 1).rlike(_SENTENCE_END_PATTERN)
    return (
        when(n_words == 0, lit(None).cast("string"))
        .when(n_separators * 4 > n_words, "navigation")
        .when(is_short & text.rlike(boilerplate_pattern), "boilerplate")
        .when(line["symbols"] > n_words, "symbols")
        .when((n_words >= 3) & ~text.rlike(r"[\p{Ll}\p{Lo}]"), "no_lower_case")
        .when((n_words >= 4) & (n_adjacent_repeats * 2 > n_words), "repeated_word")
        .when(
            ~ends_sentence & (is_short | ~text.rlike(_SENTENCE_MARK_PATTERN)),
            "punctuation",
        )
    )


def _compute_metrics(lines: Column, words: Column, rules: QualityRules) -> Column:
    non_blank_lines = F.filter(lines, lambda line: size(line["words"]) > 0)["text"]
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": _total(lines["symbols"]),
        "n_dup_lines": size(non_blank_lines) - size(array_distinct(non_blank_lines)),
        "n_repeat_words": _count_repeated_words(words, rules.repeat_window),
        "lost_chars": length(array_join(flatten(failed_lines["words"]), "")),
    }
    return struct(
        *[count.cast("long").alias(name) for name, count in counts.items()],
        array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
        ).alias("clean_text"),
        transform(
            failed_lines, lambda line: line.dropFields("text", "words", "symbols")
        ).alias("removed_lines"),
    )


def _with_quality_flags(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    base_failed = (n_words < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    within_loss_limit = (
        100 * metrics["lost_chars"] <= rules.max_lost_percent * metrics["word_chars"]
    )
    return metrics.withField("base_failed", base_failed).withField(
        "kept", ~base_failed & within_loss_limit
    )


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by a window of `window_size` words that occurs more than once.

    Most texts take the fast path, where all window hashes are distinct. The rest compare the actual words.
    """
    last_start = size(words) - window_size

    def build_window(start: Column) -> Column:
        window_text = concat_ws(
            " ", *[words[start + offset] for offset in range(window_size)]
        )
        return struct(window_text.alias("window"), start.alias("place"))

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_windows, i - 1)["window"],
                get(sorted_windows, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["place"])

    def count_covered_words(starts: Column) -> Column:
        return _total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(window_size)),
            )
        )

    windows = transform(sequence(lit(0), last_start), build_window)
    return (
        when(last_start <= 0, 0)
        .when(size(array_distinct(_hash_windows(words, window_size))) == size(words), 0)
        .otherwise(
            let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
        )
    )


def _hash_windows(words: Column, window_size: int) -> Column:
    """Hash the `window_size` words starting at each position by recursively combining two half-size windows."""
    if window_size == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        shifted_hashes = F.slice(half_hashes, window_size // 2 + 1, size(half_hashes))
        return zip_with(
            half_hashes, shifted_hashes, lambda left, right: xxhash64(left, right)
        )

    return let(_hash_windows(words, window_size - window_size // 2), combine_halves)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0), lambda acc, x: acc + x)
