SELECT p.run_id, p.account_id, position // 1000 AS batch_no, count(DISTINCT position) AS asked,
       count(r.seq) AS returned, count(DISTINCT r.market_sku) AS answered,
       coalesce(sum(len(r.price_suggestion)), 0)::BIGINT AS items
FROM {{numbered_products}} p
LEFT JOIN (SELECT DISTINCT * FROM suggestion_records) r
       ON r.run_id = p.run_id AND r.account_id = p.account_id AND r.market_sku = p.product_id
GROUP BY ALL
