-- The two newest exports per date and offer, on the dates that both span.
WITH lines AS (
    SELECT recency, send_ts::DATE AS send_date, offer_id, revenue
    FROM (${good_export_lines})
    WHERE recency <= 2 AND send_ts IS NOT NULL AND offer_id IS NOT NULL
), spans AS (
    SELECT recency, min(send_date) AS first_date, max(send_date) AS last_date
    FROM lines
    GROUP BY recency
)
SELECT
    send_date, offer_id,
    count(*) FILTER (recency = 2) AS old_drops,
    count(*) FILTER (recency = 1) AS new_drops,
    coalesce(sum(revenue) FILTER (recency = 2), 0)::DECIMAL(28, 4) AS old_revenue,
    coalesce(sum(revenue) FILTER (recency = 1), 0)::DECIMAL(28, 4) AS new_revenue,
    (SELECT last_date FROM spans WHERE recency = 2) - send_date AS age_days
FROM lines
WHERE (SELECT count(*) FROM spans WHERE send_date BETWEEN first_date AND last_date) = 2
GROUP BY send_date, offer_id
