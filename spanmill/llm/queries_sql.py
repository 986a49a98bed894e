"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1 : i + 5], ' ')
                                  FOR i IN range(greatest(len(words) - 4, sign(len(words))))]) AS shingles
    FROM texts),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(origin, doc_id) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT origin, other FROM reached JOIN links USING (doc_id))
SELECT doc_id, max(len(shingles)) AS n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached JOIN sets USING (doc_id) GROUP BY doc_id"""
