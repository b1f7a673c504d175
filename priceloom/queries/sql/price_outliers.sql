WITH stored AS MATERIALIZED (SELECT * FROM {{current_rows}} WHERE product_id <> 0),
usual AS (
    SELECT product_id, median(price) AS usual_price
    FROM stored WHERE price > 0 GROUP BY product_id HAVING count(*) >= 5
)
SELECT api_id, product_id, date, price, usual_price,
       CASE WHEN price <= 0 THEN 'not_positive' WHEN price > 5 * usual_price THEN 'too_high'
            WHEN 5 * price < usual_price THEN 'too_low' END AS kind
FROM stored LEFT JOIN usual USING (product_id)
WHERE kind IS NOT NULL
