SELECT
    kind, flagged_key, bool_or(window_days = 14) AS in_14, bool_or(window_days = 30) AS in_30,
    count(DISTINCT offer_id) AS offer_count
FROM (
    SELECT 'offer' AS kind, offer_id::VARCHAR AS flagged_key, window_days, offer_id
    FROM (${flagged_offers})
    UNION ALL
    SELECT 'creative', creative_type, window_days, offer_id FROM (${flagged_creatives})
)
GROUP BY kind, flagged_key
