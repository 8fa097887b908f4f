-- The primary accounts, with the name by which the schedule refers to them.
SELECT *, split_part(coalesce(revenue_pub_id, 'nan'), '.', 1) || '_' || source_code AS dataset
FROM accounts
WHERE status = 'PRIMARY'
