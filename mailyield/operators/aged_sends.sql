-- Every send with null amounts as 0, its segment, and its age counted from the newest send.
SELECT
    send_ts, affiliate_id, dp_pub, offer_id, creative_type, vertical,
    coalesce(revenue, 0) AS revenue,
    coalesce(delivered, 0) AS delivered,
    coalesce(opens, 0) AS opens,
    coalesce(clicks, 0) AS clicks,
    coalesce(opportunity_cost, 0) AS opportunity_cost,
    coalesce(regexp_matches(message, '(?i)dkim'), false) AS is_dkim,
    send_ts::DATE AS send_date,
    (SELECT max(send_ts) FROM sends) - send_ts AS age
FROM sends
