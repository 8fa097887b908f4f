SELECT * EXCLUDE (drops, ctr)
FROM (
    SELECT dp_pub, offer_id, ${group_measures}
    FROM (${aged_sends})
    WHERE age <= INTERVAL 30 DAY
    GROUP BY ALL
)
WHERE dp_pub IS NOT NULL AND offer_id IS NOT NULL
