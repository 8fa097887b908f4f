SELECT
    dp_pub,
    (row_number() OVER (PARTITION BY dp_pub ORDER BY opportunity_cost, offer_id))::INT AS loss_rank,
    offer_id, drops, revenue, delivered, opportunity_cost, ecpm,
    opportunity_cost::DOUBLE / sum(opportunity_cost) OVER (PARTITION BY dp_pub) AS loss_share
FROM (
    SELECT dp_pub, offer_id, ${group_measures}
    FROM (${aged_sends})
    WHERE age <= INTERVAL 30 DAY AND dp_pub IS NOT NULL AND offer_id IS NOT NULL
    GROUP BY ALL
)
WHERE opportunity_cost < 0
QUALIFY loss_rank <= 3
