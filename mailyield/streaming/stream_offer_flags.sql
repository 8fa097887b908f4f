SELECT window_days, offer_id, drops, revenue, delivered, opportunity_cost, ecpm
FROM (${flagged_offers})
