WITH kept AS (${affiliate_sends}),
bad_offers AS (${flagged_offers}),
bad_creatives AS (${flagged_creatives}),
recent AS (
    SELECT
        *,
        EXISTS (FROM bad_offers f WHERE f.offer_id = s.offer_id) OR EXISTS (
            FROM bad_creatives f WHERE f.offer_id = s.offer_id AND f.creative_type = s.creative_type
        ) AS bad
    FROM kept s
    WHERE age <= INTERVAL 30 DAY
), plans AS (
    SELECT
        affiliate_id, scheduled_ts,
        EXISTS (FROM bad_offers f WHERE f.offer_id = p.offer_id) AS bad_offer,
        EXISTS (FROM bad_creatives f WHERE contains(p.creative_type, f.creative_type))
            AS bad_creative
    FROM (${plans_with_list}) p
    JOIN (
        SELECT dp_pub, last(affiliate_id ORDER BY send_ts, affiliate_id) AS affiliate_id
        FROM kept
        GROUP BY dp_pub
    ) USING (dp_pub)
    WHERE scheduled_ts >= TIMESTAMP '2023-08-01 09:00:00'
), losses AS (
    SELECT
        affiliate_id, year, month, health_label, streak,
        count(bad) AS recent_drops,
        coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS recent_revenue,
        coalesce(sum(opportunity_cost), 0)::DECIMAL(28, 4) AS recent_opportunity_cost,
        count(*) FILTER (bad) AS flagged_drops,
        coalesce(sum(revenue) FILTER (bad), 0)::DECIMAL(28, 4) AS flagged_revenue,
        coalesce(sum(opportunity_cost) FILTER (bad), 0)::DECIMAL(28, 4) AS flagged_opportunity_cost
    FROM (${affiliate_current_health})
    LEFT JOIN recent USING (affiliate_id)
    WHERE health_label = 'Low Performing'
    GROUP BY ALL
)
SELECT
    l.*,
    count(scheduled_ts) AS upcoming_mailings,
    count(*) FILTER (bad_offer) AS upcoming_offer_mailings,
    count(*) FILTER (bad_creative) AS upcoming_creative_mailings,
    min(scheduled_ts) AS next_ts
FROM losses l
LEFT JOIN plans p ON p.affiliate_id = l.affiliate_id AND (bad_offer OR bad_creative)
GROUP BY ALL
