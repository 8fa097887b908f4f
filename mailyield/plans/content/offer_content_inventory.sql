SELECT offer_id, count(*) AS content_inventory, count(DISTINCT offer_ids) AS id_lists
FROM (${content_mentions})
GROUP BY offer_id
