WITH plans AS (
    SELECT dp_pub, scheduled_ts::DATE AS day, offer_id, count(*) AS n
    FROM (${plans_with_list})
    GROUP BY ALL
), drops AS (
    SELECT dp_pub, send_ts::DATE AS day, offer_id, count(*) AS n FROM sends GROUP BY ALL
)
SELECT *, planned - as_planned AS missed, sent - as_planned AS unplanned
FROM (
    SELECT
        dp_pub,
        sum(coalesce(p.n, 0))::BIGINT AS planned,
        sum(coalesce(d.n, 0))::BIGINT AS sent,
        sum(least(coalesce(p.n, 0), coalesce(d.n, 0)))::BIGINT AS as_planned
    FROM plans p FULL JOIN drops d USING (dp_pub, day, offer_id)
    WHERE dp_pub IS NOT NULL AND offer_id IS NOT NULL
        AND day BETWEEN (SELECT min(day) FROM plans) AND (SELECT max(day) FROM drops)
    GROUP BY dp_pub
)
