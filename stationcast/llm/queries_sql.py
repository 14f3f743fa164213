"""Brute-force DuckDB reference SQL for the corpus query columns that do not depend on a model or on sampling."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

BENCHMARK_HITS = f"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_PATTERN}) AS words, least(13, len(words)) AS span
    FROM benchmark
),
windows AS (
    SELECT item_id, array_to_string(words[i : i + span - 1], ' ') AS run
    FROM items, range(1, len(words) - span + 2) AS starts (i) WHERE span > 0
),
runs AS (
    SELECT doc_id, span, unnest(range(1, len(words) - span + 2)) AS i,
        unnest([array_to_string(words[k : k + span - 1], ' ') FOR k IN range(1, len(words) - span + 2)]) AS run
    FROM docs, (SELECT DISTINCT span FROM items WHERE span > 0)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(i, i + span)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_SPACED_WORD_PATTERN}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2)) IF len(words) > 0
    ]) AS shingles
    FROM docs
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

BASE_QUALITY_MEASURES = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, {_SPACED_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, {_SPACED_WORD_PATTERN})] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS i,
        unnest([array_to_string(words[k : k + 4], ' ') FOR k IN range(1, len(words) - 3)]) AS run
    FROM docs
),
twins AS (SELECT doc_id, i FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(i, i + 5)) AS word FROM twins) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (doc_id)
"""
