WITH segments AS (
    SELECT vertical, dp_pub, offer_id, is_dkim, ${group_measures}
    FROM (${aged_sends})
    WHERE delivered > 0
    GROUP BY ALL
), terms AS (
    SELECT
        vertical, unnest(['click', 'revenue']) AS amount,
        unnest([d.clicks, d.revenue])::DOUBLE * n.delivered / (d.delivered + n.delivered) AS above,
        unnest([n.clicks, n.revenue])::DOUBLE * d.delivered / (d.delivered + n.delivered) AS below
    FROM (FROM segments WHERE is_dkim) d
    JOIN (FROM segments WHERE NOT is_dkim) n USING (vertical, dp_pub, offer_id)
), pooled AS (
    SELECT
        vertical, amount, count(*) AS comparisons,
        if(top > 0 AND bottom > 0, top / bottom, NULL) AS lift,
        if(count(*) >= 10, exp(1.96 * sqrt(sum((above / top - below / bottom) ^ 2))), NULL)
            AS margin
    FROM (
        SELECT *, sum(above) OVER pool AS top, sum(below) OVER pool AS bottom
        FROM terms
        WINDOW pool AS (PARTITION BY vertical, amount)
    )
    GROUP BY vertical, amount, top, bottom
)
SELECT
    vertical, comparisons,
    c.lift AS click_lift, c.lift / c.margin AS click_lift_low, c.lift * c.margin AS click_lift_high,
    r.lift AS revenue_lift,
    r.lift / r.margin AS revenue_lift_low, r.lift * r.margin AS revenue_lift_high
FROM (FROM pooled WHERE amount = 'click') c
JOIN (FROM pooled WHERE amount = 'revenue') r USING (vertical, comparisons)
