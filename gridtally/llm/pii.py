"""PII detection and redaction using validated regex patterns, plus a BiLSTM-CRF for the formats they miss."""

import ipaddress
import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from gridtally.llm.pii_examples import passes_luhn, generate_seed_examples
from gridtally.llm.ragged import MEGABYTE, iter_text_slices
from gridtally.llm.tagger import Span, SpanTagger
from gridtally.llm.workers import map_texts

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_SPANS_SQL_TYPE = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)


def _is_ipv4(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    return 13 <= sum(map(str.isdigit, match)) <= 19 and passes_luhn(match)


def _is_phone_number(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _is_ip_address(value: str) -> bool:
    try:
        return bool(ipaddress.ip_address(value.replace("[.]", ".")))
    except ValueError:
        return False


# Maps each kind to a regex, whose first group captures a candidate, and a validator. A pattern's second
# alternative consumes a run of characters that failed to match, which keeps the search linear on long runs.
_PATTERNS = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]++(?:\.[0-9]+){3})|[0-9]+"), _is_ipv4),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])+)"), _is_card_number),
    "phone": (re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _is_phone_number),
}
PII_KINDS = tuple(_PATTERNS)

# The tagger decides whether a value is PII, but its span boundaries are imprecise and it can't verify a check digit.
# For these kinds, a permissive regex finds the boundaries of a tagged value and a validator checks that it is plausible.
_NUMBER_PATTERN = re.compile(
    r"(?<!\w)\+?(?:\([0-9]+\)[ -]?)?[0-9](?:(?:[ ./-]| [/-] | ?\([0-9]+\) ?)?[0-9]){0,40}+(?!\w)"
)
_EMAIL_PATTERN = re.compile(
    r"(?i)(?<![\w.%+-])[\w.%+-]++(?:@| ?[\[({]at[\])}] ?)[\w-]+(?:(?:\.| ?[\[({]dot[\])}] ?)[\w-]+)+"
)
_CANDIDATE_PATTERNS = {
    "email": (_EMAIL_PATTERN, bool),
    "ip": (
        re.compile(
            r"(?i)(?<!\w)(?:[0-9a-f]+(?:::?[0-9a-f]+)+|[0-9]+(?:(?:\.|\[\.\])[0-9]+)+)"
        ),
        _is_ip_address,
    ),
    "card": (_NUMBER_PATTERN, _is_card_number),
    "phone": (_NUMBER_PATTERN, _is_phone_number),
}
_BOUNDARY_SEARCH_CHARS = 64


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if match[1] and is_valid(match[1])
    ]


@cache
def starter_tagger() -> SpanTagger:
    """Return a tagger trained on synthetic examples. It is corpus-independent, so it is cached per process."""
    return SpanTagger.fit(generate_seed_examples())


def train_tagger(
    labelled: DataFrame, max_examples: int = 10_000, steps: int = 900
) -> SpanTagger:
    """Train a tagger on at most `max_examples` rows of `text` and `spans` (`kind`, `start`, `end`), sampled by hash.

    Rows with a null in either column are skipped. If the sample has no spans, the tagger detects nothing.
    """
    sample = (
        labelled.select("text", "spans")
        .dropna()
        .orderBy(xxhash64("text", "spans"))
        .take(max_examples)
    )
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample
    ]
    return SpanTagger.fit(examples, steps)


def detect_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add `pii_spans`: `kind`, `start`, exclusive `end` (code points) and `by_pattern`, ordered by kind and start.

    All pattern matches are included, even where different kinds overlap. The tagger scans every text without
    truncation and adds the spans that overlap no pattern match. Tagged spans of the four built-in kinds must pass
    validation, such as the Luhn check for card numbers; spans of other kinds are kept regardless of length. Null
    and empty texts have no spans. All rows, including duplicates, and all other columns are preserved. Empty input
    gives an empty result.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _scan(texts, tagger)], pa.list_(_SPAN_TYPE)
        )

    return docs.withColumn("pii_spans", map_texts(docs, detect_spans, _SPANS_SQL_TYPE))


def redact_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each span that `detect_pii` finds in `text` with a placeholder for its kind, such as `[email]`.

    Overlapping spans merge into one placeholder, named after the earliest span (the longest on ties). Null texts
    and texts without spans are unchanged. All rows and all other columns are preserved.
    """

    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _mask_spans(text, spans) if spans else None
                for text, spans in _scan(texts, tagger)
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text", coalesce(map_texts(docs, redact_texts, "string"), "text")
    )


def _scan(texts: pa.Array, tagger: SpanTagger) -> Iterator[tuple[str, list[tuple]]]:
    kinds = (*PII_KINDS, *tagger.kinds)
    for _, chunk in iter_text_slices(texts, 2 * MEGABYTE):
        strings = chunk.to_pylist()
        prefilter_mask = pc.match_substring_regex(chunk, "[0-9@]").to_pylist()
        for text, tagged_spans, can_match in zip(
            strings, tagger.find(strings), prefilter_mask
        ):
            pattern_spans = find_pattern_spans(text) if can_match else []
            spans = [(*span, True) for span in pattern_spans] + [
                (*span, False)
                for span in _resolve_tagged_spans(tagged_spans, pattern_spans, text)
            ]
            yield text, sorted(spans, key=lambda span: (kinds.index(span[0]), span[1]))


def _resolve_tagged_spans(
    tagged_spans: list[Span], pattern_spans: list[Span], text: str
) -> Iterator[Span]:
    """Align tagged spans to complete values, skipping any that overlap a pattern match or an earlier result."""
    covered_mask, tagged_mask = np.zeros((2, len(text)), bool)
    for mask, spans in (covered_mask, pattern_spans), (tagged_mask, tagged_spans):
        for _, start, end in spans:
            mask[start:end] = True
    for span in tagged_spans:
        if covered_mask[span.start : span.end].all():
            continue
        for start, end in (
            _iter_candidate_spans(span, text, tagged_mask)
            if span.kind in _CANDIDATE_PATTERNS
            else [_expand_to_word_boundaries(span, text)]
        ):
            if not covered_mask[start:end].any():
                covered_mask[start:end] = True
                yield Span(span.kind, start, end)


def _iter_candidate_spans(
    span: Span, text: str, tagged_mask: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield valid matches overlapping a span if at least half tagged, or else the overlap if valid and space-delimited."""
    pattern, is_valid = _CANDIDATE_PATTERNS[span.kind]
    for match in pattern.finditer(
        text,
        max(span.start - _BOUNDARY_SEARCH_CHARS, 0),
        span.end + _BOUNDARY_SEARCH_CHARS,
    ):
        start = max(match.start(), span.start)
        end = min(match.end(), span.end)
        if start >= end:
            continue
        if tagged_mask[match.start() : match.end()].mean() >= 0.5 and is_valid(
            match[0]
        ):
            yield match.span()
        elif f" {text[start:end]} " in f" {match[0]} " and is_valid(text[start:end]):
            yield start, end


def _expand_to_word_boundaries(span: Span, text: str) -> tuple[int, int]:
    _, start, end = span
    while start and _ALPHANUMERIC.issuperset(text[start - 1 : start + 1]):
        start -= 1
    while end < len(text) and _ALPHANUMERIC.issuperset(text[end - 1 : end + 1]):
        end += 1
    return start, end


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
