WITH recent AS (
    SELECT * FROM (${window_sends}) WHERE window_days = 30
), segments AS (
    SELECT 'offer' AS grain, offer_id, '' AS creative_type, is_dkim, ${group_measures}
    FROM recent
    GROUP BY offer_id, is_dkim
    UNION ALL
    SELECT 'creative', offer_id, creative_type, is_dkim, ${group_measures}
    FROM recent
    WHERE creative_type IS NOT NULL
    GROUP BY offer_id, creative_type, is_dkim
)
SELECT
    grain, offer_id, creative_type,
    coalesce(d.drops, 0) AS dkim_drops, coalesce(n.drops, 0) AS non_dkim_drops,
    d.ecpm AS dkim_ecpm, n.ecpm AS non_dkim_ecpm, d.ctr AS dkim_ctr, n.ctr AS non_dkim_ctr
FROM (FROM segments WHERE is_dkim) d
FULL JOIN (FROM segments WHERE NOT is_dkim) n USING (grain, offer_id, creative_type)
