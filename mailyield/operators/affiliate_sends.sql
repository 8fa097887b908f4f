-- The sends since the start of the trends that have an affiliate once the overrides are applied.
SELECT
    s.* REPLACE (coalesce(o.affiliate_id, s.affiliate_id) AS affiliate_id),
    date_trunc('month', s.send_ts)::DATE AS month_start
FROM (${aged_sends}) s
LEFT JOIN affiliate_overrides o ON o.dp_pub = s.dp_pub
WHERE s.send_ts >= DATE '2022-01-01' AND coalesce(o.affiliate_id, s.affiliate_id) IS NOT NULL
