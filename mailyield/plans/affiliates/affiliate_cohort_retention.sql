WITH kept AS (
    SELECT *, min(month_start) OVER (PARTITION BY affiliate_id) AS cohort_month
    FROM (${affiliate_sends})
), grid AS (
    SELECT
        cohort_month, cohort_size,
        unnest(
            range(date_diff('month', cohort_month, (SELECT max(month_start) FROM kept)) + 1)
        )::INT AS months_since
    FROM (SELECT cohort_month, count(DISTINCT affiliate_id) AS cohort_size FROM kept GROUP BY ALL)
)
SELECT
    g.cohort_month, months_since, cohort_size,
    count(DISTINCT affiliate_id) AS active_affiliates,
    coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue,
    count(DISTINCT affiliate_id) / cohort_size AS retention
FROM grid g
LEFT JOIN kept s
    ON s.cohort_month = g.cohort_month
    AND date_diff('month', s.cohort_month, s.month_start) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
