-- The numbered exports; recency is 1 for the newest.
SELECT *, rank() OVER (ORDER BY export_no DESC) AS recency
FROM (
    SELECT DISTINCT file_name, regexp_extract(file_name, '[0-9]+')::BIGINT AS export_no
    FROM send_exports
    WHERE regexp_full_match(file_name, 'send_log \((0|[1-9][0-9]*)\)\.csv')
)
