"""DuckDB reference SQL for the model-independent parts of the corpus queries, used for comparison in tests."""

QUALITY_COUNTS = r"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed)
), repeated AS (
    SELECT doc_id, count(DISTINCT place - step) AS total
    FROM (SELECT * FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
        unnest(range(8)) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(total, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parsed LEFT JOIN repeated USING (doc_id)
"""

URL_RULE_MATCHES = """
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT *, (
    SELECT arg_max(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM parts
"""
