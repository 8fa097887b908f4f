WITH reviews AS (
    SELECT
        days_back, (SELECT max(send_ts)::DATE FROM sends) - days_back AS cut_off,
        offer_id, creative_type, ${group_measures}
    FROM (VALUES (21), (14), (7), (0)) weeks (days_back)
    JOIN (${aged_sends}) ON age BETWEEN to_days(days_back) AND to_days(days_back + 14)
    WHERE offer_id IS NOT NULL AND creative_type IS NOT NULL
    GROUP BY days_back, offer_id, creative_type
)
SELECT
    offer_id, creative_type, min(cut_off) AS first_flagged, max(cut_off) AS last_flagged,
    count(*)::INT AS times_flagged, arg_max(opportunity_cost, cut_off) AS opportunity_cost,
    CASE
        WHEN min(days_back) > 0 THEN 'cleared' WHEN bool_or(days_back = 7) THEN 'ongoing' ELSE 'new'
    END AS status
FROM reviews
WHERE ecpm < 1 AND opportunity_cost < -1000 AND offer_id NOT IN (${exempt_offers})
GROUP BY offer_id, creative_type
