SELECT
    * REPLACE (left(reporting_content_id, 7) AS reporting_content_id),
    coalesce(type_pitch, pitch_resolution) AS content_pitch
FROM content_catalog
