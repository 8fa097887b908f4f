SELECT * EXCLUDE (file_name, export_no, recency) FROM (${good_export_lines}) WHERE recency = 1
