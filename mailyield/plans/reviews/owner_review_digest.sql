WITH owned AS MATERIALIZED (
    SELECT plan_no, offer_id, scheduled_ts, analyst, emailer
    FROM (${upcoming_plans}) p
    JOIN (${primary_accounts}) a ON a.dataset IS NOT DISTINCT FROM p.dataset
    WHERE offer_id IN (SELECT offer_id FROM (${flagged_offers}))
)
SELECT
    owner_role, owner_name, count(DISTINCT plan_no) AS mailings,
    count(DISTINCT offer_id) AS offer_count, min(scheduled_ts) AS next_ts
FROM owned UNPIVOT (owner_name FOR owner_role IN (analyst, emailer))
GROUP BY owner_role, owner_name
