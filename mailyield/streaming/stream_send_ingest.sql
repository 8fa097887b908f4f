SELECT send_date, drops, dkim_drops, revenue, delivered, opportunity_cost
FROM (
    SELECT send_date, count(*) FILTER (is_dkim) AS dkim_drops, ${group_measures}
    FROM (${aged_sends})
    WHERE send_date IS NOT NULL
    GROUP BY send_date
)
