SELECT
    affiliate_id, year(month_start)::INT AS year, month(month_start)::INT AS month,
    revenue, delivered, clicks, opens,
    (revenue::DOUBLE + lag(revenue, 1, revenue) OVER months::DOUBLE) / 2 AS rolling_revenue,
    (delivered + lag(delivered, 1, delivered) OVER months) / 2 AS rolling_delivered,
    (clicks + lag(clicks, 1, clicks) OVER months) / 2 AS rolling_clicks,
    (opens + lag(opens, 1, opens) OVER months) / 2 AS rolling_opens
FROM (SELECT affiliate_id, month_start, ${group_measures} FROM (${affiliate_sends}) GROUP BY ALL)
WINDOW months AS (PARTITION BY affiliate_id ORDER BY month_start)
