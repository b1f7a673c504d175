SELECT api_id,
       (row_number() OVER (PARTITION BY api_id
                           ORDER BY price / recommended_price DESC, product_id))::INT AS place,
       date, product_id, offer_id, price, recommended_price, price / recommended_price AS ratio
FROM (SELECT * FROM {{current_rows}} QUALIFY date = max(date) OVER (PARTITION BY api_id))
WHERE recommended_price > 0 AND price > recommended_price
QUALIFY place <= 10
