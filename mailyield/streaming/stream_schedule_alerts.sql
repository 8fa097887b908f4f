SELECT
    scheduled_ts, dataset, drop_slot, campaign_id, creative_type,
    first(losing ORDER BY length(losing) DESC, losing) AS matched_creative,
    count(*)::INT AS match_count
FROM (${upcoming_plans})
JOIN (SELECT DISTINCT creative_type AS losing FROM (${flagged_creatives}))
    ON contains(creative_type, losing)
GROUP BY plan_no, scheduled_ts, dataset, drop_slot, campaign_id, creative_type
