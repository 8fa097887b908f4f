SELECT scheduled_ts, coalesce(COLUMNS(* EXCLUDE (scheduled_ts)), 'No drops in last 30 days.')
FROM (
    SELECT
        scheduled_ts, p.dataset, drop_slot, campaign_id,
        format('$${:,.2f}', revenue::DOUBLE) AS revenue,
        format('$${:,.2f}', ecpm) AS ecpm,
        delivered::VARCHAR AS delivered,
        format('$${:,.2f}', opportunity_cost::DOUBLE) AS opportunity_cost,
        analyst
    FROM (${upcoming_plans}) p
    JOIN (${primary_accounts}) a ON a.dataset IS NOT DISTINCT FROM p.dataset
    LEFT JOIN (${publisher_offer_history}) h ON h.dp_pub = a.dp_pub AND h.offer_id = p.offer_id
)
