-- The offers whose active rows are all paid per thousand e-mails.
SELECT offer_id
FROM (${active_offers})
WHERE offer_id IS NOT NULL
GROUP BY offer_id
HAVING count(*) = count(*) FILTER (payout_type = 'CPM')
