SELECT
    scheduled_ts, p.dataset, drop_slot, send_strategy, campaign_id,
    revenue, ecpm, delivered, opportunity_cost, cto, analyst, rep.account_rep, emailer
FROM (${upcoming_plans}) p
JOIN (${primary_accounts}) a ON a.dataset IS NOT DISTINCT FROM p.dataset
LEFT JOIN (${publisher_offer_history}) h ON h.dp_pub = a.dp_pub AND h.offer_id = p.offer_id
LEFT JOIN (${active_offers}) o ON o.offer_id = h.offer_id
LEFT JOIN (${active_offers}) rep ON rep.offer_id::VARCHAR = split_part(campaign_id, '-', 1)
WHERE p.offer_id IN (SELECT offer_id FROM (${flagged_offers}))
