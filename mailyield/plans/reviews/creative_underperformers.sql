WITH recent AS (${window_sends}), whole_offers AS (
    SELECT window_days, offer_id, ${group_measures} FROM recent GROUP BY ALL
), offer_segments AS (
    SELECT window_days, offer_id, is_dkim, ${group_measures} FROM recent GROUP BY ALL
), creative_segments AS (
    SELECT window_days, offer_id, creative_type, is_dkim, ${group_measures} FROM recent GROUP BY ALL
), offer_years AS (
    SELECT offer_id, ${group_measures}
    FROM (${aged_sends})
    WHERE age <= INTERVAL 365 DAY
    GROUP BY ALL
), inventory AS (
    SELECT try_cast(token AS BIGINT) AS offer_id, content_inventory
    FROM (
        SELECT unnest(regexp_split_to_array(offer_ids, '[,.]')) AS token, content_inventory
        FROM (SELECT offer_ids, count(*) AS content_inventory FROM content_catalog GROUP BY ALL)
    )
    WHERE regexp_full_match(token, '[0-9]+')
)
SELECT
    window_days, offer_id, offer_name, creative_type,
    c.revenue AS creative_revenue, o.revenue AS offer_revenue,
    o.ecpm AS offer_ecpm, c.ecpm AS creative_ecpm, nullif(c.ecpm - o.ecpm, 'NaN') AS ecpm_diff,
    dc.ecpm AS dkim_creative_ecpm, nc.ecpm AS non_dkim_creative_ecpm,
    d.ecpm AS dkim_ecpm, n.ecpm AS non_dkim_ecpm,
    o.ctr AS offer_ctr, c.ctr AS creative_ctr, nullif(c.ctr - o.ctr, 'NaN') AS ctr_diff,
    dc.ctr AS dkim_creative_ctr, nc.ctr AS non_dkim_creative_ctr,
    d.ctr AS dkim_ctr, n.ctr AS non_dkim_ctr,
    content_inventory, y.ecpm AS year_offer_ecpm, y.ctr AS year_offer_ctr, vertical_ctr,
    c.delivered, c.opportunity_cost, c.drops,
    vertical, account_rep, payout_type, advertiser_name, delayed_reporting, operational_status
FROM (${flagged_creatives}) c
LEFT JOIN (${active_offers}) USING (offer_id)
LEFT JOIN (${vertical_click_rates}) USING (vertical)
LEFT JOIN whole_offers o USING (window_days, offer_id)
LEFT JOIN (FROM offer_segments WHERE is_dkim) d USING (window_days, offer_id)
LEFT JOIN (FROM offer_segments WHERE NOT is_dkim) n USING (window_days, offer_id)
LEFT JOIN (FROM creative_segments WHERE is_dkim) dc USING (window_days, offer_id, creative_type)
LEFT JOIN (FROM creative_segments WHERE NOT is_dkim) nc USING (window_days, offer_id, creative_type)
LEFT JOIN offer_years y USING (offer_id)
LEFT JOIN inventory USING (offer_id)
WHERE payout_type IS DISTINCT FROM 'CPM'
