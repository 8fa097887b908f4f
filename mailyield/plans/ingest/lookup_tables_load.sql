SELECT
    table_name, if(key IS NULL, 'null_key', 'repeated_key') AS problem,
    coalesce(key, '') AS key_value, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows
FROM (
    SELECT 'offers' AS table_name, offer_id::VARCHAR AS key, copies
    FROM (SELECT *, count(*) AS copies FROM (${active_offers}) GROUP BY ALL)
    UNION ALL
    SELECT 'accounts', dataset, copies
    FROM (SELECT *, count(*) AS copies FROM (${primary_accounts}) GROUP BY ALL)
    UNION ALL
    SELECT 'content_catalog', left(reporting_content_id, 7), copies
    FROM (SELECT *, count(*) AS copies FROM content_catalog GROUP BY ALL)
)
GROUP BY table_name, key
HAVING key IS NULL OR sum(copies) > 1
