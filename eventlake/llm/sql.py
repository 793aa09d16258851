"""DuckDB reference SQL defining the expected results of the corpus queries.

For queries that also return model predictions, the SQL covers only the rule-based columns.
"""

from string import ascii_lowercase, ascii_uppercase

from eventlake.llm.columns import WORD_PATTERN, WHITESPACE_TOKEN_PATTERN

_TEXT = "coalesce(text, '')"
_LOWERCASE_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"

BENCHMARK_OVERLAPS = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '{WORD_PATTERN}') AS w FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '{WORD_PATTERN}') AS w FROM benchmark),
item_windows AS (
    SELECT item_id, least(len(w), 10) AS n,
        unnest([w[i:i + 9] FOR i IN range(1, greatest(len(w) - 9, 1) + 1)]) AS phrase
    FROM items WHERE len(w) > 0),
text_windows AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS start,
        unnest([w[i:i + n - 1] FOR i IN range(1, len(w) - n + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM item_windows)) AS n FROM texts)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
    FROM text_windows JOIN item_windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '{WHITESPACE_TOKEN_PATTERN}') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([w[i:i + 4] FOR i IN range(1, greatest(len(w) - 4, 1) + 1)]) AS shingle
    FROM texts WHERE len(w) > 0),
sets AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sets a JOIN sets b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(origin, doc_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT origin, partner FROM reached JOIN links USING (doc_id))
SELECT origin AS doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = origin) AS n_shingles,
    min(reached.doc_id) AS component_id
FROM reached GROUP BY origin
"""

TEXT_STATISTICS = f"""
WITH texts AS (
    SELECT doc_id, {_TEXT} AS text, regexp_extract_all({_TEXT}, '{WHITESPACE_TOKEN_PATTERN}') AS w,
        [it FOR it IN string_split({_TEXT}, chr(10)) IF regexp_matches(it, '{WHITESPACE_TOKEN_PATTERN}')]
            AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS start,
        unnest([w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS phrase
    FROM texts),
repeated AS (
    SELECT doc_id, unnest(range(start, start + 3)) AS word
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
SELECT doc_id, len(w) AS n_words,
    coalesce(list_sum([length(it) FOR it IN w]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(DISTINCT word) FROM repeated r WHERE r.doc_id = texts.doc_id) AS n_repeat_words
FROM texts
"""
