-- Every planned mailing with the one list that it is counted for.
SELECT p.*, (SELECT min(dp_pub) FROM (${primary_accounts}) a WHERE a.dataset = p.dataset) AS dp_pub
FROM planned_sends p
