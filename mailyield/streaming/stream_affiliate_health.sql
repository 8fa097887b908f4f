SELECT affiliate_id, year, month, revenue, delivered, severity_total, health_label
FROM (${affiliate_health_report})
