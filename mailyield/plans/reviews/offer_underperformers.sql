SELECT
    window_days, offer_id, offer_name, revenue, ecpm, delivered, opportunity_cost, cto, drops,
    vertical, account_rep, payout_type, advertiser_name, delayed_reporting, operational_status
FROM (${flagged_offers})
LEFT JOIN (${active_offers}) USING (offer_id)
WHERE payout_type IS DISTINCT FROM 'CPM'
