SELECT
    send_ts, dp_pub, offer_id, creative_type, revenue, delivered, clicks,
    nullif(revenue::DOUBLE * 1000 / delivered, 'NaN') AS ecpm,
    nullif(clicks::DOUBLE * 1000 / delivered, 'NaN') AS clicks_per_mille
FROM sends
