WITH flags AS MATERIALIZED (${flagged_creatives})
SELECT
    scheduled_ts, p.dataset, drop_slot, send_strategy, campaign_id, p.creative_type, content_type,
    revenue, delivered, ecpm AS creative_ecpm, opportunity_cost, vertical_ctr,
    analyst, rep.account_rep, emailer
FROM (${upcoming_plans}) p
JOIN (${primary_accounts}) a ON a.dataset IS NOT DISTINCT FROM p.dataset
LEFT JOIN (${publisher_creative_history}) h
    ON h.dp_pub = a.dp_pub AND h.offer_id = p.offer_id AND h.creative_type = p.creative_type
LEFT JOIN (${active_offers}) o ON o.offer_id = h.offer_id
LEFT JOIN (${vertical_click_rates}) v ON v.vertical = o.vertical
LEFT JOIN (${active_offers}) rep ON rep.offer_id::VARCHAR = split_part(campaign_id, '-', 1)
WHERE EXISTS (FROM flags f WHERE contains(p.creative_type, f.creative_type))
