SELECT vertical, ctr AS vertical_ctr
FROM (SELECT vertical, ${group_measures} FROM (${aged_sends}) GROUP BY vertical)
WHERE vertical IS NOT NULL
