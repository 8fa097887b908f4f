-- One row per review window and creative that it flags.
SELECT *
FROM (
    SELECT window_days, cost_limit, offer_id, creative_type, ${group_measures}
    FROM (${window_sends})
    WHERE creative_type IS NOT NULL
    GROUP BY ALL
)
WHERE ecpm < 1 AND opportunity_cost < cost_limit AND offer_id NOT IN (${exempt_offers})
