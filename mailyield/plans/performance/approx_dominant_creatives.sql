SELECT
    vertical, creative_type, count(*) AS approx_drops,
    (sum(count(*)) OVER (PARTITION BY vertical))::BIGINT AS vertical_drops
FROM sends
WHERE vertical IS NOT NULL AND creative_type IS NOT NULL
GROUP BY vertical, creative_type
QUALIFY approx_drops * 100 >= vertical_drops
