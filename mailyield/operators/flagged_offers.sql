-- One row per review window and offer that it flags.
SELECT *
FROM (
    SELECT window_days, cost_limit, offer_id, ${group_measures} FROM (${window_sends}) GROUP BY ALL
)
WHERE ecpm < 1 AND opportunity_cost < cost_limit AND offer_id NOT IN (${exempt_offers})
