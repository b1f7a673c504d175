-- Snapshot rows and their origin, from the enclosing statement's feed_records.
SELECT run_id, account_id, product_id, offer_id, price, old_price, vat, recommended_price,
       sales_percent, fbo_fulfillment_amount, equering_cost, campaign_id AS api_id, 2 AS shop_id,
       (run_ts AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Moscow')::DATE AS date,
       run_ts, request_id, first_seq
FROM {{products_of_records}}
LEFT JOIN {{prices_of_records}} USING (run_id, account_id, product_id)
LEFT JOIN {{recommendations_of_records}} USING (run_id, account_id, product_id)
LEFT JOIN {{fees_of_records}} USING (run_id, account_id, product_id, offer_id)
JOIN refresh_runs USING (run_id)
JOIN {{account_credentials}} USING (account_id)
WHERE campaign_id IS NOT NULL
