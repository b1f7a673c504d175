WITH fresh AS (
    SELECT * FROM {{snapshot_of_pages}}
    QUALIFY row_number() OVER (PARTITION BY api_id, product_id, date
                               ORDER BY run_ts DESC, run_id DESC, account_id) = 1
)
SELECT product_id,
       coalesce(f.offer_id, s.offer_id) AS offer_id,
       coalesce(f.price, s.price) AS price,
       coalesce(f.old_price, s.old_price) AS old_price,
       coalesce(f.vat, s.vat) AS vat,
       coalesce(f.recommended_price, s.recommended_price) AS recommended_price,
       coalesce(f.sales_percent, s.sales_percent) AS sales_percent,
       coalesce(f.fbo_fulfillment_amount, s.fbo_fulfillment_amount) AS fbo_fulfillment_amount,
       coalesce(f.equering_cost, s.equering_cost) AS equering_cost,
       api_id, coalesce(f.shop_id, s.shop_id) AS shop_id, date,
       CASE WHEN s.row_id IS NULL THEN 'inserted' WHEN f.run_id IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM {{current_rows}} s FULL JOIN fresh f USING (api_id, product_id, date)
