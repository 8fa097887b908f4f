SELECT
    is_delayed, (age_days // 7)::INT AS age_weeks,
    sum(old_drops)::BIGINT AS old_drops,
    sum(new_drops)::BIGINT AS new_drops,
    sum(old_revenue)::DECIMAL(28, 4) AS old_revenue,
    sum(new_revenue)::DECIMAL(28, 4) AS new_revenue,
    nullif(sum(old_revenue)::DOUBLE / sum(new_revenue), 'NaN') AS reported_share
FROM (
    SELECT
        *,
        EXISTS (FROM offers o WHERE o.offer_id = c.offer_id AND delayed_reporting = 'Yes')
            AS is_delayed
    FROM (${compared_exports}) c
)
GROUP BY 1, 2
