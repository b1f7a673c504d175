WITH stored AS MATERIALIZED (SELECT * FROM {{current_rows}} WHERE price > 0)
SELECT d.api_id, d.product_id, d.date, d.price, d.old_price,
       (d.old_price - d.price) / d.old_price AS discount,
       count(p.price) AS prior_days, min(p.price) AS prior_low, max(p.price) AS prior_high,
       CASE WHEN prior_days = 0 THEN 'unknown' WHEN d.old_price > prior_high THEN 'inflated'
            ELSE 'supported' END AS verdict
FROM stored d
LEFT JOIN stored p ON p.api_id = d.api_id AND p.product_id = d.product_id
                  AND p.date BETWEEN d.date - 14 AND d.date - 1
WHERE d.old_price > d.price
GROUP BY d.api_id, d.product_id, d.date, d.price, d.old_price
