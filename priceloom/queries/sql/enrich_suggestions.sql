SELECT run_id, account_id, product_id, offer_id, recommended_price
FROM {{dedup_products}}
LEFT JOIN {{last_buybox}} USING (run_id, account_id, product_id)
