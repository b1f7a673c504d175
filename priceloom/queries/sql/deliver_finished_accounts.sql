SELECT run_id, account_id, api_id, date,
       run_ts + to_hours((count(*) - 1) // 100000) AS delivered_at,
       (count(*) + 999) // 1000 AS suggestion_calls, (count(*) + 499) // 500 AS tariff_calls,
       count(*) AS products, count(price) AS with_price,
       count(recommended_price) AS with_recommended, count(sales_percent) AS with_sales_percent,
       sum(price) AS price_sum, sum(recommended_price) AS recommended_sum
FROM {{price_snapshot_from_records}}
JOIN refresh_runs USING (run_id)
GROUP BY run_id, account_id, api_id, date, run_ts
