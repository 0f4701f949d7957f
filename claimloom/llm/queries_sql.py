"""Exact near-duplicate grouping in DuckDB SQL, comparing all overlapping pairs without sketches."""

from string import ascii_lowercase, ascii_uppercase

NEAR_DUPLICATES = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n + 1:n + 5], ' ') FOR n IN range(greatest(len(words) - 4, 1))])
        AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles AS x JOIN shingles AS y USING (shingle) GROUP BY ALL)
        JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
