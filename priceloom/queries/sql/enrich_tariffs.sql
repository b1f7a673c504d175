SELECT run_id, account_id, product_id, offer_id,
       sales_percent, fbo_fulfillment_amount, equering_cost
FROM {{dedup_products}}
LEFT JOIN {{pivot_tariffs}} USING (run_id, account_id, product_id, offer_id)
