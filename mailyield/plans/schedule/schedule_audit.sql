WITH checked AS (
    SELECT
        *,
        (
            SELECT count(*)
            FROM (${primary_accounts}) a
            WHERE a.dataset IS NOT DISTINCT FROM p.dataset
        ) AS matches,
        EXISTS (FROM offers o WHERE o.offer_id = p.offer_id) AS is_listed,
        EXISTS (FROM (${active_offers}) o WHERE o.offer_id = p.offer_id) AS is_active,
        count(*) OVER (PARTITION BY dataset, drop_slot, scheduled_ts::DATE) AS bookings
    FROM (${upcoming_plans}) p
)
SELECT *
FROM (
    SELECT
        scheduled_ts, dataset, drop_slot, campaign_id, offer_id,
        unnest([
            CASE WHEN matches = 0 THEN 'no_account' WHEN matches > 1 THEN 'several_accounts' END,
            CASE WHEN NOT is_listed THEN 'unknown_offer'
                WHEN NOT is_active THEN 'canceled_offer' END,
            CASE WHEN coalesce(split_part(campaign_id, '-', 1), '') <> offer_id::VARCHAR
                THEN 'campaign_mismatch' END,
            CASE WHEN bookings > 1 AND dataset IS NOT NULL AND drop_slot IS NOT NULL
                THEN 'double_booked' END
        ]) AS problem
    FROM checked
)
WHERE problem IS NOT NULL
