WITH lines AS (
    SELECT *, send_ts::DATE AS send_date FROM (${good_export_lines}) WHERE send_ts IS NOT NULL
), spans AS (
    SELECT export_no, min(send_date) AS first_date, max(send_date) AS last_date
    FROM lines
    GROUP BY export_no
)
SELECT
    send_date, export_no, count(*) AS drops,
    coalesce(sum(revenue), 0)::DECIMAL(28, 4) AS revenue,
    coalesce(sum(delivered), 0)::BIGINT AS delivered,
    coalesce(sum(opportunity_cost), 0)::DECIMAL(28, 4) AS opportunity_cost
FROM lines l
WHERE export_no = (
    SELECT max(s.export_no) FROM spans s WHERE l.send_date BETWEEN first_date AND last_date
)
GROUP BY send_date, export_no
