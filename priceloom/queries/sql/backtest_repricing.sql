WITH RECURSIVE kept AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY api_id, product_id ORDER BY date) AS step,
           1 / (1 + coalesce(vat, 0))
               - (coalesce(sales_percent, 0) + coalesce(equering_cost, 0)) / 100 AS share,
           coalesce(fbo_fulfillment_amount, 0) AS fixed
    FROM {{current_rows}} WHERE price > 0
), replay AS (
    SELECT api_id, product_id, step, price AS simulated FROM kept WHERE step = 1
    UNION ALL
    SELECT api_id, product_id, step + 1,
           CASE WHEN recommended_price > 0
                THEN least(greatest(recommended_price, 0.95 * simulated), 1.05 * simulated)
                ELSE simulated END
    FROM replay JOIN kept USING (api_id, product_id, step)
)
SELECT api_id, product_id, count(price) AS days,
       count(*) FILTER (recommended_price > 0) AS compared,
       count(*) FILTER (price <= recommended_price) AS actual_wins,
       count(*) FILTER (simulated <= recommended_price) AS simulated_wins,
       avg(price * share - fixed) AS actual_net, avg(simulated * share - fixed) AS simulated_net,
       arg_max(simulated, step) AS next_price
FROM replay LEFT JOIN kept USING (api_id, product_id, step)
GROUP BY ALL
