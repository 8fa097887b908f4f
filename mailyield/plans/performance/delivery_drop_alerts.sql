WITH measured AS (
    SELECT dp_pub, send_ts::DATE AS send_date, delivered FROM sends WHERE delivered IS NOT NULL
), days AS (
    SELECT dp_pub, send_date, count(*) AS drops, sum(delivered) / count(*) AS mean_delivered
    FROM measured
    GROUP BY ALL
)
SELECT d.*, count(*) AS baseline_drops, sum(delivered) / count(*) AS baseline_delivered
FROM days d
JOIN measured m ON m.dp_pub = d.dp_pub AND m.send_date BETWEEN d.send_date - 30 AND d.send_date - 1
GROUP BY d.dp_pub, d.send_date, drops, mean_delivered
HAVING baseline_drops >= 3 AND mean_delivered < baseline_delivered / 2
