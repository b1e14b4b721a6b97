"""Reference queries for the exact corpus jobs, in plain DuckDB SQL without suffix arrays or MinHash signatures."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_BENCHMARK_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_SPACED_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_BENCHMARK_WORDS} AS words FROM documents),
items AS (
    SELECT row_number() OVER () AS item, item_id, {_BENCHMARK_WORDS} AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
),
windows AS (
    SELECT item, item_id, width, unnest(range(1, len(words) - width + 2)) AS item_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS doc_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM docs JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
),
found AS (SELECT * FROM passages JOIN windows USING (passage)),
hit AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit
    FROM (SELECT doc_id, unnest(range(doc_word, doc_word + width)) AS word FROM found) GROUP BY doc_id
),
listed AS (
    SELECT doc_id, count(id) AS n_items, string_agg(id, ',' ORDER BY id) AS ids
    FROM (SELECT DISTINCT doc_id, item_id::VARCHAR AS id FROM found) GROUP BY doc_id
),
runs AS (
    SELECT doc_id, item, width, doc_word - item_word AS shift,
        doc_word - row_number() OVER (PARTITION BY doc_id, item, doc_word - item_word ORDER BY doc_word) AS run
    FROM found
),
longest AS (
    SELECT doc_id, max(n) AS longest_match
    FROM (SELECT doc_id, count(*) + width - 1 AS n FROM runs GROUP BY doc_id, item, width, shift, run) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM docs LEFT JOIN hit USING (doc_id) LEFT JOIN listed USING (doc_id) LEFT JOIN longest USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, other FROM reachable JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
"""
