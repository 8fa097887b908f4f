SELECT year, month, from_label, health_label AS to_label, count(*) AS affiliates
FROM (
    SELECT *, lag(health_label) OVER (PARTITION BY affiliate_id ORDER BY year, month) AS from_label
    FROM (${affiliate_health_report})
)
WHERE from_label IS NOT NULL
GROUP BY ALL
