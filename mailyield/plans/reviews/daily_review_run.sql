-- Here the newest export stands in for the send log.
WITH sends AS (
    SELECT * FROM (${good_export_lines}) WHERE recency = 1
), flags AS (
    SELECT 'offer' AS review, window_days, opportunity_cost FROM (${flagged_offers})
    UNION ALL
    SELECT 'creative', window_days, opportunity_cost FROM (${flagged_creatives})
)
SELECT
    review, window_days,
    (SELECT file_name FROM (${numbered_exports}) WHERE recency = 1) AS file_name,
    (SELECT max(send_ts)::DATE FROM sends) AS report_date,
    count(opportunity_cost) AS flagged,
    coalesce(sum(opportunity_cost), 0)::DECIMAL(28, 4) AS opportunity_cost
FROM (
    VALUES ('offer', 14), ('offer', 30), ('creative', 14), ('creative', 30)
) sheets (review, window_days)
LEFT JOIN flags USING (review, window_days)
GROUP BY review, window_days
