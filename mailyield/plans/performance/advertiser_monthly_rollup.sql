WITH named AS (
    SELECT
        * REPLACE (coalesce(vertical, '(none)') AS vertical),
        date_trunc('month', send_ts)::DATE AS month_start,
        coalesce(
            (SELECT min(advertiser_name) FROM offers o WHERE o.offer_id = s.offer_id), '(none)'
        ) AS advertiser_name
    FROM (${aged_sends}) s
    WHERE send_ts IS NOT NULL
), grains AS (
    SELECT 'advertiser' AS grain, * FROM named
    UNION ALL SELECT 'vertical', * REPLACE ('(all)' AS advertiser_name) FROM named
    UNION ALL SELECT 'total', * REPLACE ('(all)' AS vertical, '(all)' AS advertiser_name) FROM named
)
SELECT
    month_start, grain, vertical, advertiser_name,
    drops, offer_count, revenue, delivered, opportunity_cost, ecpm
FROM (
    SELECT
        month_start, grain, vertical, advertiser_name,
        count(DISTINCT offer_id) AS offer_count, ${group_measures}
    FROM grains
    GROUP BY ALL
)
