SELECT
    affiliate_id, count(*)::INT AS month_count,
    regr_slope(revenue, months_ahead) AS slope,
    (max(make_date(year, month, 1)) + INTERVAL 1 MONTH)::DATE AS forecast_month,
    regr_intercept(revenue, months_ahead) AS forecast_revenue
FROM (
    SELECT
        *,
        year * 12 + month - max(year * 12 + month + 1) OVER (PARTITION BY affiliate_id)
            AS months_ahead
    FROM (${affiliate_monthly_trend})
)
GROUP BY affiliate_id
HAVING count(*) >= 3
