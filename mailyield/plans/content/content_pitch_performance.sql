SELECT vertical, content_pitch, pieces, drops, revenue, delivered, ecpm, ctr
FROM (
    SELECT vertical, content_pitch, count(DISTINCT creative_type) AS pieces, ${group_measures}
    FROM (${aged_sends})
    JOIN (SELECT DISTINCT reporting_content_id, content_pitch FROM (${content_catalog_clean}))
        ON reporting_content_id = creative_type
    WHERE vertical IS NOT NULL AND content_pitch IS NOT NULL
    GROUP BY vertical, content_pitch
)
