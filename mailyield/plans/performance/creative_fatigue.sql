WITH exposed AS (
    SELECT
        * REPLACE (coalesce(vertical, '(none)') AS vertical),
        dense_rank() OVER (PARTITION BY dp_pub, offer_id, creative_type ORDER BY send_ts) AS seen
    FROM (${aged_sends})
    WHERE COLUMNS(['send_ts', 'dp_pub', 'offer_id', 'creative_type']) IS NOT NULL
)
SELECT vertical, exposure, drops, delivered, ecpm, ctr
FROM (
    SELECT vertical, least(seen, 10)::INT AS exposure, ${group_measures} FROM exposed GROUP BY ALL
)
