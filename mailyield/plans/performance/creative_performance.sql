WITH recent AS (${window_sends})
SELECT
    c.* EXCLUDE (ecpm, ctr, cto),
    c.ecpm AS creative_ecpm, c.ctr AS creative_ctr, o.ecpm AS offer_ecpm
FROM (SELECT window_days, offer_id, creative_type, ${group_measures} FROM recent GROUP BY ALL) c
JOIN (SELECT window_days, offer_id, ${group_measures} FROM recent GROUP BY ALL) o
    USING (window_days, offer_id)
WHERE creative_type IS NOT NULL
