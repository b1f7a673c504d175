WITH feed_records AS (
    SELECT * REPLACE ('' AS run_id, row_number() OVER (ORDER BY fetched_at, run_id, seq) AS seq),
           'prices' AS feed
    FROM price_records
), newest AS (
    SELECT account_id, market_sku AS product_id, max(fetched_at) AS updated_at,
           last(run_id ORDER BY fetched_at, run_id) AS run_id
    FROM price_records WHERE price IS NOT NULL GROUP BY account_id, market_sku
)
SELECT account_id, product_id, price, old_price, vat, updated_at, newest.run_id
FROM {{prices_of_records}} JOIN newest USING (account_id, product_id)
