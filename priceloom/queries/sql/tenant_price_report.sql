WITH owners AS (
    SELECT DISTINCT client_id, attribute_value AS api_id
    FROM account_list JOIN account_service_data ON account_id = id
    WHERE attribute_id = 5 AND client_id IS NOT NULL
)
SELECT client_id, date_trunc('week', date)::DATE AS week_start, count(DISTINCT api_id) AS campaigns,
       count(DISTINCT product_id) AS products, count(*) AS listing_days,
       count(*) FILTER (price > 0 AND old_price > price) AS discounted,
       count(*) FILTER (recommended_price > 0 AND price > recommended_price) AS above_recommended,
       avg(sales_percent) AS mean_sales_percent
FROM {{current_rows}} JOIN owners USING (api_id)
GROUP BY ALL
