WITH losing AS (${flagged_offers}), best AS (
    SELECT *, row_number() OVER (PARTITION BY dp_pub ORDER BY ecpm DESC, offer_id) - 1 AS turn
    FROM (
        SELECT dp_pub, offer_id, ${group_measures}
        FROM (${aged_sends})
        SEMI JOIN (FROM offers WHERE operational_status = 'Live') USING (offer_id)
        ANTI JOIN losing USING (offer_id)
        WHERE age <= INTERVAL 120 DAY
        GROUP BY ALL
    )
    WHERE delivered > 0 AND ecpm >= 1
    QUALIFY turn < 3
), freed AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY dp_pub, scheduled_ts::DATE ORDER BY drop_slot NULLS FIRST
    ) - 1 AS place
    FROM (${plans_with_list})
    WHERE scheduled_ts >= TIMESTAMP '2023-08-01 09:00:00'
        AND offer_id IN (SELECT offer_id FROM losing)
)
SELECT
    scheduled_ts, dataset, drop_slot, campaign_id, p.offer_id, p.dp_pub,
    b.offer_id AS swap_offer_id, ecpm AS swap_ecpm, delivered AS swap_delivered
FROM freed p
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY dp_pub) AS choices FROM best) b
    ON b.dp_pub = p.dp_pub AND place < choices
    AND turn = (scheduled_ts::DATE - DATE '1970-01-01' + place) % choices
