-- The typed lines of the numbered exports that have no bad cell.
SELECT
    file_name, export_no, recency, line_id,
    try_cast(send_ts AS TIMESTAMP) AS send_ts,
    nullif(affiliate_id, '') AS affiliate_id,
    nullif(dp_pub, '') AS dp_pub,
    try_cast(offer_id AS BIGINT) AS offer_id,
    nullif(creative_type, '') AS creative_type,
    nullif(vertical, '') AS vertical,
    nullif(message, '') AS message,
    try_cast(revenue AS DECIMAL(18, 4)) AS revenue,
    try_cast(delivered AS BIGINT) AS delivered,
    try_cast(opens AS BIGINT) AS opens,
    try_cast(clicks AS BIGINT) AS clicks,
    try_cast(opportunity_cost AS DECIMAL(18, 4)) AS opportunity_cost
FROM send_exports
JOIN (${numbered_exports}) USING (file_name)
WHERE line_id NOT IN (SELECT line_id FROM (${export_cells}) WHERE is_bad)
