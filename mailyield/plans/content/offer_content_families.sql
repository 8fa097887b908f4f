WITH RECURSIVE named AS MATERIALIZED (
    SELECT DISTINCT piece_no, offer_id FROM (${content_mentions}) SEMI JOIN offers USING (offer_id)
), links AS MATERIALIZED (
    SELECT DISTINCT a.offer_id, b.offer_id AS other FROM named a JOIN named b USING (piece_no)
), reach (offer_id, other) AS (
    SELECT offer_id, offer_id FROM offers WHERE offer_id IS NOT NULL
    UNION
    SELECT r.offer_id, l.other FROM reach r JOIN links l ON l.offer_id = r.other
), members AS (
    SELECT offer_id, min(other) AS family_id FROM reach GROUP BY offer_id
)
SELECT *
FROM members
JOIN (
    SELECT
        family_id,
        count(DISTINCT offer_id) AS family_size,
        count(DISTINCT piece_no) AS family_pieces
    FROM members LEFT JOIN named USING (offer_id)
    GROUP BY family_id
) USING (family_id)
