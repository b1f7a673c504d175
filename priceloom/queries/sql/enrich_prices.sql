SELECT run_id, account_id, product_id, offer_id, price, old_price, vat
FROM {{dedup_products}}
LEFT JOIN {{last_prices}} USING (run_id, account_id, product_id)
