WITH kept AS (${affiliate_sends}), months AS (
    SELECT *, lag(month_start) OVER (PARTITION BY affiliate_id ORDER BY month_start) AS previous
    FROM (SELECT DISTINCT affiliate_id, month_start FROM kept)
), changes AS (
    SELECT
        m.affiliate_id, m.month_start, s.offer_id,
        sum(if(s.month_start = m.month_start, revenue, -revenue))::DECIMAL(28, 4) AS change
    FROM months m
    JOIN kept s ON s.affiliate_id = m.affiliate_id AND s.month_start IN (m.month_start, m.previous)
    WHERE m.previous IS NOT NULL
    GROUP BY ALL
)
SELECT
    affiliate_id, year(month_start)::INT AS year, month(month_start)::INT AS month,
    sum(change)::DECIMAL(28, 4) AS revenue_change,
    first(offer_id ORDER BY change, offer_id) FILTER (fell) AS falling_offer_id,
    min(change) FILTER (fell) AS falling_change,
    first(offer_id ORDER BY change DESC, offer_id) FILTER (rose) AS rising_offer_id,
    max(change) FILTER (rose) AS rising_change
FROM (
    SELECT
        *, offer_id IS NOT NULL AND change < 0 AS fell, offer_id IS NOT NULL AND change > 0 AS rose
    FROM changes
)
GROUP BY affiliate_id, month_start
