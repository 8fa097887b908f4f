WITH later_months AS (
    SELECT
        *,
        nullif(rolling_revenue / rolling_delivered * 1000, 'NaN') AS rolling_ecpm,
        nullif(rolling_clicks / rolling_opens * 100, 'NaN') AS rolling_cto
    FROM (${affiliate_monthly_trend})
    QUALIFY row_number() OVER (PARTITION BY affiliate_id ORDER BY year, month) > 1
), filled AS (
    SELECT *, last_value(rolling_ecpm IGNORE NULLS) OVER series AS known_ecpm
    FROM later_months
    WINDOW series AS (PARTITION BY affiliate_id ORDER BY year, month)
), changed AS (
    SELECT
        * EXCLUDE (known_ecpm),
        nullif((rolling_revenue / lag(rolling_revenue) OVER w - 1) * 100, 'NaN')
            AS revenue_pct_change,
        nullif((known_ecpm / lag(known_ecpm) OVER w - 1) * 100, 'NaN') AS ecpm_pct_change,
        nullif((rolling_delivered / lag(rolling_delivered) OVER w - 1) * 100, 'NaN')
            AS delivered_pct_change
    FROM filled
    WINDOW w AS (PARTITION BY affiliate_id ORDER BY year, month)
), scored AS (
    SELECT
        *,
        CASE
            WHEN revenue_pct_change >= 10 THEN 0.75 WHEN revenue_pct_change >= 0 THEN 0.5
            WHEN revenue_pct_change >= -5 THEN 0 WHEN revenue_pct_change >= -10 THEN -0.5
            ELSE -0.75
        END::DOUBLE AS revenue_score,
        CASE
            WHEN ecpm_pct_change >= 0 THEN 0.25 WHEN ecpm_pct_change >= -10 THEN 0 ELSE -0.25
        END::DOUBLE AS ecpm_score,
        CASE
            WHEN delivered_pct_change >= 0 THEN 0.25 WHEN delivered_pct_change >= -10 THEN 0
            ELSE -0.25
        END::DOUBLE AS delivered_score,
        revenue_score + ecpm_score + delivered_score AS severity_total
    FROM changed
)
SELECT
    *,
    CASE
        WHEN severity_total >= 0.75 THEN 'High' WHEN severity_total >= 0.5 THEN 'Average'
        WHEN severity_total >= 0.25 THEN 'Stable' ELSE 'Low'
    END || ' Performing' AS health_label
FROM scored
