SELECT * EXCLUDE (drops, ctr)
FROM (
    SELECT dp_pub, offer_id, creative_type, ${group_measures}
    FROM (${aged_sends})
    WHERE age <= INTERVAL 120 DAY
    GROUP BY ALL
)
WHERE dp_pub IS NOT NULL AND offer_id IS NOT NULL AND creative_type IS NOT NULL
