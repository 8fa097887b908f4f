WITH flags AS (
    SELECT DISTINCT creative_type AS pattern FROM (${flagged_creatives})
), alternatives AS (
    FROM flags UNION ALL SELECT '' WHERE NOT EXISTS (FROM flags)
)
SELECT * EXCLUDE (plan_no)
FROM (
    SELECT
        p.*,
        first(pattern ORDER BY length(pattern) DESC, pattern) AS matched_creative,
        count(*)::INT AS match_count
    FROM (${upcoming_plans}) p
    JOIN alternatives ON regexp_matches(creative_type, pattern)
    GROUP BY ALL
)
