WITH windowed AS (
    SELECT
        s.*,
        coalesce(payout_type, '(none)') AS payout_type,
        date_trunc('week', send_ts)::DATE - unnest([0, 7]) AS window_start
    FROM (${aged_sends}) s
    LEFT JOIN (
        SELECT offer_id, min(payout_type) AS payout_type FROM (${active_offers}) GROUP BY offer_id
    ) USING (offer_id)
    WHERE send_ts IS NOT NULL
)
SELECT window_start, payout_type, is_dkim, drops, revenue, delivered, ecpm, ctr
FROM (SELECT window_start, payout_type, is_dkim, ${group_measures} FROM windowed GROUP BY ALL)
