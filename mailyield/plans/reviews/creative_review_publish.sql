SELECT
    (SELECT strftime(max(send_ts), '%m-%d-%y') FROM sends) AS report_label,
    window_days, offer_id, creative_type,
    format('$${:,.2f}', revenue::DOUBLE) AS creative_revenue,
    format('$${:,.2f}', round_even(ecpm * 100, 0) / 100) AS creative_ecpm,
    format('{:,.2f}%', round_even(ctr * 100, 0) / 100) AS creative_ctr,
    format('$${:,.2f}', round_even(opportunity_cost::DOUBLE * 100, 0) / 100) AS opportunity_cost
FROM (${flagged_creatives})
