SELECT
    affiliate_id, dp_pub, count(*) OVER affiliate AS list_count, drops, revenue,
    first_send_ts, last_send_ts, drops / sum(drops) OVER affiliate AS drop_share
FROM (
    SELECT
        coalesce(o.affiliate_id, s.affiliate_id) AS affiliate_id, s.dp_pub,
        min(send_ts) AS first_send_ts, max(send_ts) AS last_send_ts, ${group_measures}
    FROM (${aged_sends}) s
    LEFT JOIN affiliate_overrides o ON o.dp_pub = s.dp_pub
    GROUP BY 1, 2
)
WHERE affiliate_id IS NOT NULL AND dp_pub IS NOT NULL
WINDOW affiliate AS (PARTITION BY affiliate_id)
QUALIFY list_count >= 2
