SELECT
    file_name, column_name, count(*) AS line_count,
    count(*) FILTER (is_empty) AS empty_cells,
    count(*) FILTER (is_bad) AS bad_cells,
    min(line_id) FILTER (is_bad) AS first_bad_line,
    arg_min(cell, line_id) FILTER (is_bad) AS first_bad_value
FROM (${export_cells})
GROUP BY file_name, column_name
