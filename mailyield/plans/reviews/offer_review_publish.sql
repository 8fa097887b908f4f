SELECT
    (SELECT strftime(max(send_ts), '%m-%d-%y') FROM sends) AS report_label,
    * REPLACE (
        format('$${:,.2f}', revenue::DOUBLE) AS revenue,
        format('$${:,.2f}', ecpm) AS ecpm,
        format('$${:,.2f}', opportunity_cost::DOUBLE) AS opportunity_cost
    )
FROM (${offer_underperformers})
