SELECT run_id, account_id, position // 500 AS batch_no, count(*) AS offers,
       list(offer_id ORDER BY position) AS offer_ids,
       json_object('shopSkus', offer_ids)::VARCHAR AS body
FROM {{numbered_products}}
GROUP BY run_id, account_id, batch_no
