WITH counted_back AS (
    SELECT *, row_number() OVER back AS back_no, first_value(health_label) OVER back AS last_label
    FROM (${affiliate_health_report})
    WINDOW back AS (PARTITION BY affiliate_id ORDER BY year DESC, month DESC)
)
SELECT
    affiliate_id, arg_min(year, back_no) AS year, arg_min(month, back_no) AS month,
    last_label AS health_label,
    coalesce(min(back_no) FILTER (health_label <> last_label) - 1, count(*))::INT AS streak,
    count(*) FILTER (health_label = 'Low Performing')::INT AS low_months
FROM counted_back
GROUP BY affiliate_id, last_label
