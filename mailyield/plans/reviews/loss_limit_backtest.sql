WITH periods AS (
    SELECT
        offer_id, ((SELECT max(send_ts)::DATE FROM sends) - send_date) // 15 AS periods_back,
        ${group_measures}
    FROM (${aged_sends})
    WHERE offer_id IS NOT NULL AND offer_id NOT IN (${exempt_offers})
    GROUP BY 1, 2
), trials AS (
    SELECT *, unnest([-250, -500, -1000, -2500])::DOUBLE AS cost_below
    FROM (
        SELECT
            later.*, seen.ecpm AS seen_ecpm, seen.opportunity_cost AS seen_cost,
            unnest([0.5, 1, 1.5, 2])::DOUBLE AS ecpm_below
        FROM periods seen
        LEFT JOIN periods later
            ON later.offer_id = seen.offer_id AND later.periods_back = seen.periods_back - 1
        WHERE seen.periods_back > 0
    )
)
SELECT
    ecpm_below, cost_below,
    count(*) FILTER (hit) AS flags,
    count(drops) FILTER (hit) AS mailed_again,
    count(*) FILTER (hit AND opportunity_cost < 0) AS lost_again,
    coalesce(sum(drops) FILTER (hit), 0)::BIGINT AS later_drops,
    coalesce(sum(revenue) FILTER (hit), 0)::DECIMAL(28, 4) AS later_revenue,
    coalesce(sum(opportunity_cost) FILTER (hit), 0)::DECIMAL(28, 4) AS later_opportunity_cost,
    nullif(lost_again / mailed_again, 'NaN') AS lost_again_share
FROM (SELECT *, seen_ecpm < ecpm_below AND seen_cost < cost_below AS hit FROM trials)
GROUP BY ecpm_below, cost_below
