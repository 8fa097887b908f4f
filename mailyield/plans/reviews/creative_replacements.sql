WITH losers AS (
    SELECT * FROM (${flagged_creatives}) WHERE window_days = 30
), best AS (
    SELECT *
    FROM (
        SELECT offer_id, creative_type, ${group_measures}
        FROM (${aged_sends})
        WHERE age <= INTERVAL 120 DAY AND creative_type IS NOT NULL
        GROUP BY ALL
    )
    ANTI JOIN losers USING (offer_id, creative_type)
    WHERE delivered > 0 AND ecpm >= 1
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY ecpm DESC, creative_type) = 1
)
SELECT
    offer_id, l.creative_type, l.ecpm AS creative_ecpm, l.opportunity_cost,
    b.creative_type AS replacement, b.ecpm AS replacement_ecpm, b.drops AS replacement_drops
FROM losers l
LEFT JOIN best b USING (offer_id)
