-- The planned mailings that have not gone out yet, each with a number of its own.
SELECT row_number() OVER () AS plan_no, *
FROM planned_sends
WHERE scheduled_ts >= TIMESTAMP '2023-08-01 09:00:00'
