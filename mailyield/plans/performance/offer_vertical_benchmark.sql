SELECT
    offer_id, vertical, delivered, clicks * 100 / delivered AS offer_ctr, vertical_ctr,
    rank() OVER (PARTITION BY vertical ORDER BY clicks * 100 / delivered DESC) AS ctr_rank,
    count(*) OVER (PARTITION BY vertical) AS vertical_offers
FROM (SELECT DISTINCT offer_id, vertical FROM (${active_offers}) WHERE vertical IS NOT NULL)
JOIN (
    SELECT offer_id, ${group_measures}
    FROM (${aged_sends})
    WHERE age <= INTERVAL 30 DAY
    GROUP BY ALL
) USING (offer_id)
LEFT JOIN (${vertical_click_rates}) USING (vertical)
WHERE delivered > 0
