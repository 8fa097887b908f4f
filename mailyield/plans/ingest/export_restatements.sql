SELECT
    * EXCLUDE (age_days),
    CASE WHEN old_drops = 0 THEN 'added' WHEN new_drops = 0 THEN 'removed' ELSE 'restated' END
        AS change_type
FROM (${compared_exports})
WHERE old_drops <> new_drops OR old_revenue <> new_revenue
