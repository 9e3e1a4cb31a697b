"""Brute-force reference implementations of the corpus operators, on lists of (doc_id, text)."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def windows(words, width):
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def find_pattern_matches(text):
    """Return (kind, start, end) for every PII regex match that passes validation."""

    def passes_luhn(digits):
        return (
            sum(
                sum(map(int, str(int(d) * (1 + i % 2))))
                for i, d in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def compute_quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = WHITESPACE_TOKEN_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WHITESPACE_TOKEN_PATTERN.search(line)]
    ngrams = windows(words, 8) if len(words) >= 8 else []
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def passes_line_rules(text, boilerplate):
    """Return whether a text retains at least 60% of its word characters after non-prose lines are removed."""

    def is_prose(line, words):
        is_short = len(words) < 20
        return (
            4 * sum(word in ("|", ">", "/", "»", "›", "·", "•") for word in words)
            <= len(words)
            and not (is_short and any(phrase in line.lower() for phrase in boilerplate))
            and sum(map(line.count, "#*$%&|<>")) <= len(words)
            and (len(words) < 3 or any(map(str.islower, line)))
            and (
                len(words) < 4
                or 2 * sum(a == b for a, b in pairwise(words)) <= len(words)
            )
            and (
                words[-1].rstrip("\"')]").endswith((".", "!", "?"))
                or not is_short
                and any(map(line.count, ".!?"))
            )
        )

    lines = [
        (line, words)
        for line in (text or "").split("\n")
        if (words := WHITESPACE_TOKEN_PATTERN.findall(line))
    ]
    line_stats = [(len("".join(words)), is_prose(line, words)) for line, words in lines]
    return 100 * sum(n_chars for n_chars, is_kept in line_stats if is_kept) >= 60 * sum(
        n_chars for n_chars, _ in line_stats
    )


def find_near_duplicate_groups(docs):
    """Return (doc_id, n_shingles, component_id, kept), using the Jaccard similarity of all pairs sharing a shingle."""
    shingle_sets = {
        doc_id: set(windows(WHITESPACE_TOKEN_PATTERN.findall(ascii_lower(text)), 5))
        for doc_id, text in docs
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if b not in components[a] and 100 * n_common >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(component), doc_id == min(component))
        for doc_id, component in components.items()
    ]


def compute_benchmark_overlap(docs, benchmark_items, width=10):
    """Return (doc_id, n_words, n_hit, sorted item IDs) for each document's n-gram overlap with the benchmark."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        for ngram in windows(WORD_PATTERN.findall(ascii_lower(text)), width):
            item_ids_by_ngram[ngram].add(str(item_id))
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    report = []
    for doc_id, text in docs:
        words = WORD_PATTERN.findall(ascii_lower(text))
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (ngram := tuple(words[start : start + size])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        report.append((doc_id, len(words), len(hit_positions), sorted(matched_ids)))
    return report


def find_repeated_windows(docs, width):
    """Map doc_id to the (start, end) word spans of every `width`-word window whose exact text occurred earlier."""
    seen, duplicates = set(), defaultdict(list)
    for doc_id, text in sorted(docs):
        word_spans = [
            match.span() for match in WORD_PATTERN.finditer((text or "").lower())
        ]
        for start in range(len(word_spans) - width + 1):
            window = word_spans[start : start + width]
            if (passage := text[window[0][0] : window[-1][1]]) in seen:
                duplicates[doc_id].append(window)
            seen.add(passage)
    return duplicates


def split_into_units(text, unit):
    """Yield the lines of a text. If `unit` is "sentence", also split after each sentence of at least four words."""
    for line in re.split(r"(?<=\n)", text or ""):
        pending = ""
        for sentence in re.split(r"(?<=[.!?][ \t\r\f\v])", line):
            pending += sentence
            if unit == "sentence" and len(WORD_PATTERN.findall(sentence.lower())) >= 4:
                yield pending
                pending = ""
        yield pending


def split_into_phrases(sentence, gap_hash_fn):
    """Yield (text, word count, deduplication key) for each phrase. Without `gap_hash_fn`, the sentence is not split."""
    matches = list(WORD_PATTERN.finditer(ascii_lower(sentence)))
    words = tuple(match[0].lower() for match in matches)
    boundaries = set()
    hashes = gap_hash_fn(words) if gap_hash_fn and len(words) > 14 else []
    for start in range(len(hashes) - 13):
        boundaries.add(min(range(start, start + 14), key=hashes.__getitem__) + 1)
    char_offsets = {0: 0, len(words): len(sentence)} | {
        boundary: matches[boundary].start() for boundary in boundaries
    }
    for start, end in pairwise([0, *sorted(boundaries), len(words)]):
        key_length = min(max(end - start, 8), len(words))
        key_start = min(start, len(words) - key_length)
        yield sentence[
            start and char_offsets[start] : char_offsets[end]
        ], end - start, (words[key_start:][:key_length], start - key_start)


def remove_repeated_runs(docs, unit, min_words, gap_hash_fn=None):
    """Map doc_id to its text with long runs of duplicate units removed. With `gap_hash_fn`, units are phrases."""
    seen, cleaned = set(), {}
    for doc_id, text in sorted(docs):
        units, prefix = [], ""
        for segment, n_words, key in (
            phrase
            for unit_text in split_into_units(text, unit)
            for phrase in split_into_phrases(unit_text, gap_hash_fn)
        ):
            if n_words:
                units.append([prefix + segment, n_words, key in seen])
                seen.add(key)
                prefix = ""
            elif units:
                units[-1][0] += segment
            else:
                prefix += segment
        clean_text, duplicate_run = prefix, []
        for segment, n_words, is_duplicate in [*units, ("", 0, False)]:
            if is_duplicate:
                duplicate_run.append((segment, n_words))
                continue
            if sum(word_count for _, word_count in duplicate_run) < min_words:
                clean_text += "".join(run_segment for run_segment, _ in duplicate_run)
            clean_text, duplicate_run = clean_text + segment, []
        cleaned[doc_id] = None if text is None else clean_text
    return cleaned
