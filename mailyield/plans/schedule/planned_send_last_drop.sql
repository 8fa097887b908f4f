WITH drops AS (
    SELECT dp_pub, offer_id, send_ts, ${group_measures} FROM (${aged_sends}) GROUP BY ALL
), plans AS (
    SELECT *, (
        SELECT max(send_ts)
        FROM drops d
        WHERE d.dp_pub = p.dp_pub AND d.offer_id = p.offer_id AND send_ts < scheduled_ts
    ) AS last_send_ts
    FROM (${plans_with_list}) p
)
SELECT
    scheduled_ts, dataset, drop_slot, campaign_id, p.offer_id, p.dp_pub,
    last_send_ts, revenue AS last_revenue, delivered AS last_delivered,
    (scheduled_ts::DATE - last_send_ts::DATE)::INT AS rest_days
FROM plans p
LEFT JOIN drops d ON d.dp_pub = p.dp_pub AND d.offer_id = p.offer_id AND send_ts = last_send_ts
