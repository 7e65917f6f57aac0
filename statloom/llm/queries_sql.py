"""Reference implementations of corpus queries in DuckDB SQL."""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY a.doc_id, b.doc_id, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 85 * (x.n_shingles + y.n_shingles - count(*))
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n_shingles, min(member) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

BENCHMARK_LEAKS = r"""
WITH worded AS (
    SELECT is_item, id, hash(text) AS version, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT is_item, id, version,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
        AS shingle
    FROM (SELECT is_item, id, version, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW w AS (PARTITION BY is_item, id, version ORDER BY place)
    QUALIFY lead(word, 4) OVER w IS NOT NULL
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS size FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) / size AS containment
FROM shingles d JOIN items i USING (shingle)
WHERE NOT d.is_item
GROUP BY d.id, d.version, i.id, i.version, size
HAVING 5 * count(*) >= 4 * size
"""
