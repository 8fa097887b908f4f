WITH RECURSIVE pairs AS (
    SELECT DISTINCT dp_pub, affiliate_id FROM sends WHERE dp_pub IS NOT NULL
), reach (dp_pub, other) AS (
    SELECT dp_pub, dp_pub FROM pairs
    UNION
    SELECT r.dp_pub, b.dp_pub
    FROM reach r
    JOIN pairs a ON a.dp_pub = r.other
    JOIN pairs b ON b.affiliate_id = a.affiliate_id
), members AS (
    SELECT dp_pub, min(other) AS group_id FROM reach GROUP BY dp_pub
)
SELECT *
FROM members
JOIN (
    SELECT
        group_id,
        count(DISTINCT dp_pub) AS group_lists,
        count(DISTINCT affiliate_id) AS group_affiliates,
        coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS group_revenue
    FROM members JOIN sends USING (dp_pub)
    GROUP BY group_id
) USING (group_id)
