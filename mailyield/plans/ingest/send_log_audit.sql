SELECT
    coalesce(strftime(send_ts, '%Y-%m'), 'undated') AS send_month,
    count(*) AS drops,
    count(*) - count(DISTINCT whole_row) AS repeated_rows,
    count(*) FILTER (affiliate_id IS NULL) AS no_affiliate,
    count(*) FILTER (offer_id IS NULL) AS no_offer,
    count(*) FILTER (creative_type IS NULL) AS no_creative,
    count(*) FILTER (offer_id IS NOT NULL AND NOT is_listed) AS unknown_offer,
    count(*) FILTER (is_listed AND NOT is_active) AS canceled_offer,
    count(*) FILTER (is_listed AND vertical IS NOT NULL AND NOT has_vertical) AS other_vertical,
    count(*) FILTER (coalesce(delivered, 0) <= 0) AS undelivered,
    count(*) FILTER (revenue < 0) AS negative_revenue
FROM (
    SELECT
        *, s AS whole_row,
        EXISTS (FROM offers o WHERE o.offer_id = s.offer_id) AS is_listed,
        EXISTS (FROM (${active_offers}) o WHERE o.offer_id = s.offer_id) AS is_active,
        EXISTS (FROM offers o WHERE o.offer_id = s.offer_id AND o.vertical = s.vertical)
            AS has_vertical
    FROM sends s
)
GROUP BY 1
