SELECT api_id, product_id, offer_id, price, old_price, vat, recommended_price, sales_percent,
       fbo_fulfillment_amount, equering_cost,
       min(date) OVER (PARTITION BY api_id, product_id) AS first_date, date AS last_date,
       date = max(date) OVER (PARTITION BY api_id) AS listed
FROM price_history
QUALIFY row_number() OVER (PARTITION BY api_id, product_id ORDER BY date DESC, row_id DESC) = 1
