WITH results AS (
    SELECT offer_id, days, ${group_measures}
    FROM (VALUES (14), (30), (120), (365)) windows (days)
    JOIN (${aged_sends}) ON age <= to_days(days)
    WHERE offer_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    offer_id,
    coalesce(a.drops, 0) AS drops_14, a.ecpm AS ecpm_14, a.ctr AS ctr_14,
    coalesce(b.drops, 0) AS drops_30, b.ecpm AS ecpm_30, b.ctr AS ctr_30,
    coalesce(c.drops, 0) AS drops_120, c.ecpm AS ecpm_120, c.ctr AS ctr_120,
    d.drops AS drops_365, d.ecpm AS ecpm_365, d.ctr AS ctr_365
FROM (FROM results WHERE days = 365) d
LEFT JOIN (FROM results WHERE days = 120) c USING (offer_id)
LEFT JOIN (FROM results WHERE days = 30) b USING (offer_id)
LEFT JOIN (FROM results WHERE days = 14) a USING (offer_id)
