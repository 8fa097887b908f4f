-- One row per exported line and checked column, telling whether its cell is empty or bad.
SELECT
    line_id, file_name, column_name, cell,
    coalesce(cell, '') = '' AS is_empty,
    coalesce(cell, '') <> '' AND NOT CASE
        WHEN column_name = 'send_ts' THEN
            regexp_full_match(cell, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            AND coalesce(year(try_cast(cell AS TIMESTAMP)) >= 1, false)
        WHEN column_name IN ('revenue', 'opportunity_cost') THEN
            regexp_full_match(cell, '-?[0-9]{1,14}(\.[0-9]{1,4})?')
        ELSE regexp_full_match(cell, '-?[0-9]{1,18}(\.0)?')
    END AS is_bad
FROM send_exports
UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (send_ts, offer_id, revenue, delivered, opens, clicks, opportunity_cost)
)
