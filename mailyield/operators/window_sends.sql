-- The sends with an offer, once for each review window that holds them.
SELECT *
FROM (VALUES (14, -1000), (30, -2500)) windows (window_days, cost_limit)
JOIN (${aged_sends}) ON age <= to_days(window_days)
WHERE offer_id IS NOT NULL
