-- The documents that have half of a benchmark item's shingles, from an exact join on all shingles.
-- SQL has no case folding; lower case with the sharp s spelled out stands in for it.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION
    SELECT 'item', item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT kind, id, row_number() OVER () AS serial,
        regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pM\pN]+') AS words
    FROM texts
), placed AS (
    SELECT kind, id, serial, len(words) AS n_words,
        unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), runs AS (
    SELECT *, [
        word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w
    ] AS run
    FROM placed WINDOW w AS (PARTITION BY serial ORDER BY place)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE kind = 'item' AND len(words) > 0
), members AS MATERIALIZED (
    SELECT DISTINCT kind, id, serial, run[: width] AS shingle
    FROM runs JOIN widths ON place + width <= n_words
    WHERE kind = 'document' OR width = least(n_words, 5)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY serial) AS size FROM members WHERE kind = 'item'
)
SELECT members.id AS doc_id, items.id AS item_id, size AS item_shingles,
    count(*) AS shared_shingles, count(*) / size AS containment
FROM members JOIN items USING (shingle)
WHERE members.kind = 'document'
GROUP BY members.id, items.id, items.serial, size
HAVING 2 * count(*) >= size
