SELECT run_id, account_id, position // 1000 AS batch_no, count(*) AS products,
       '{"offers":[' || string_agg('{"marketSku":' || product_id || '}', ',' ORDER BY position)
           || ']}' AS body
FROM {{numbered_products}}
GROUP BY ALL
