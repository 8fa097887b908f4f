WITH paced AS (
    SELECT *, send_ts - lag(send_ts) OVER in_order AS pause
    FROM (${aged_sends})
    WHERE send_ts IS NOT NULL AND offer_id IS NOT NULL AND creative_type IS NOT NULL
    WINDOW in_order AS (PARTITION BY offer_id, creative_type ORDER BY send_ts)
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 14 DAY) OVER so_far AS flight
    FROM paced
    WINDOW so_far AS (PARTITION BY offer_id, creative_type ORDER BY send_ts)
)
SELECT
    offer_id, creative_type, first_send_ts, last_send_ts,
    drops, revenue, delivered, opportunity_cost
FROM (
    SELECT
        offer_id, creative_type, min(send_ts) AS first_send_ts, max(send_ts) AS last_send_ts,
        ${group_measures}
    FROM numbered
    GROUP BY offer_id, creative_type, flight
)
