-- Each listing's most recent row with a price above 0.
SELECT * FROM {{current_rows}}
WHERE price > 0
QUALIFY row_number() OVER (PARTITION BY api_id, product_id ORDER BY date DESC) = 1
