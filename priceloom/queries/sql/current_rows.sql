-- The price history without the rows that later ones supersede.
SELECT * FROM price_history
QUALIFY row_number() OVER (PARTITION BY api_id, product_id, date ORDER BY row_id DESC) = 1
