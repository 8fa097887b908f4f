-- Groups of near copies, from an exact comparison of all documents that share a shingle.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), members AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word,
        lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w
    ) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN members USING (doc_id) GROUP BY ALL
), overlapping AS (
    SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS common
    FROM members a JOIN members b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT here, there
    FROM overlapping JOIN sizes a ON here = a.doc_id JOIN sizes b ON there = b.doc_id
    WHERE 100 * common >= 75 * (a.size + b.size - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON other = here
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
