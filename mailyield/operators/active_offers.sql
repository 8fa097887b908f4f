-- The offers rows that are not canceled.
SELECT * FROM offers WHERE operational_status IS DISTINCT FROM 'Canceled'
