WITH days AS (
    SELECT api_id, date, count(*) AS products, count(price) AS with_price,
           count(old_price) AS with_old_price, count(vat) AS with_vat,
           count(recommended_price) AS with_recommended, count(sales_percent) AS with_sales_percent,
           count(fbo_fulfillment_amount) AS with_fulfillment, count(equering_cost) AS with_equering
    FROM {{current_rows}} GROUP BY ALL
)
SELECT *, lag(date) OVER w AS previous_date,
       coalesce(products < lag(products) OVER w / 2
                OR with_price < lag(with_price) OVER w / 2
                OR with_recommended < lag(with_recommended) OVER w / 2
                OR with_sales_percent < lag(with_sales_percent) OVER w / 2, false) AS degraded
FROM days
WINDOW w AS (PARTITION BY api_id ORDER BY date)
