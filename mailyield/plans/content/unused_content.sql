SELECT m.offer_id, left(reporting_content_id, 7) AS content_id, max(send_ts) AS last_send_ts
FROM (${content_mentions}) m
LEFT JOIN (${aged_sends}) s
    ON s.offer_id = m.offer_id AND creative_type = left(reporting_content_id, 7)
WHERE reporting_content_id IS NOT NULL AND m.offer_id IN (SELECT offer_id FROM (${active_offers}))
GROUP BY 1, 2
HAVING min(age) IS NULL OR min(age) > INTERVAL 120 DAY
