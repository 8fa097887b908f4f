WITH calendar AS (
    SELECT unnest(generate_series(min(send_ts)::DATE, max(send_ts)::DATE, INTERVAL 1 DAY))::DATE
        AS report_date
    FROM sends
), results AS (
    SELECT report_date, window_days, cost_limit, offer_id, ${group_measures}
    FROM (
        SELECT report_date, unnest([14, 30]) AS window_days, unnest([-1000, -2500]) AS cost_limit
        FROM calendar
    )
    JOIN (${aged_sends}) ON send_date BETWEEN report_date - window_days AND report_date
    WHERE offer_id IS NOT NULL
    GROUP BY ALL
)
SELECT report_date, window_days, offer_id, drops, revenue, delivered, opportunity_cost, ecpm
FROM results
WHERE ecpm < 1 AND opportunity_cost < cost_limit AND offer_id NOT IN (${exempt_offers})
