-- The totals and rates of a group of aged sends, for use in a select list.
count(*) AS drops,
sum(revenue)::DECIMAL(28, 4) AS revenue,
sum(delivered)::BIGINT AS delivered,
sum(opens)::BIGINT AS opens,
sum(clicks)::BIGINT AS clicks,
sum(opportunity_cost)::DECIMAL(28, 4) AS opportunity_cost,
nullif(sum(revenue)::DOUBLE * 1000 / sum(delivered), 'NaN') AS ecpm,
nullif(sum(clicks) / sum(delivered) * 100, 'NaN') AS ctr,
nullif(sum(clicks) / sum(opens) * 100, 'NaN') AS cto
