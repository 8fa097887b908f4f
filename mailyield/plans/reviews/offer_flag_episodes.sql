WITH episodes AS (
    SELECT offer_id, min(report_date) AS start_date, max(report_date) AS end_date, count(*) AS days
    FROM (
        SELECT
            *,
            report_date - (row_number() OVER (PARTITION BY offer_id ORDER BY report_date))::INT
                AS run
        FROM (${offer_flag_backfill})
        WHERE window_days = 14
    )
    GROUP BY offer_id, run
)
SELECT
    e.offer_id, start_date, end_date, days::INT AS flagged_days,
    end_date = (SELECT max(send_ts)::DATE FROM sends) AS ongoing,
    count(s.offer_id) AS later_drops,
    coalesce(sum(opportunity_cost), 0)::DECIMAL(28, 4) AS later_opportunity_cost
FROM episodes e
LEFT JOIN sends s
    ON s.offer_id = e.offer_id AND send_ts::DATE > start_date AND send_ts::DATE <= end_date
GROUP BY e.offer_id, start_date, end_date, days
