WITH stored AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY api_id ORDER BY date) AS step FROM {{current_rows}}
), links AS (
    SELECT n.api_id, n.date, count(o.price) AS matched,
           coalesce(geomean(n.price / o.price), 1) AS link
    FROM stored n
    LEFT JOIN stored o ON o.api_id = n.api_id AND o.product_id = n.product_id
                      AND o.step = n.step - 1 AND o.price > 0 AND n.price > 0
    GROUP BY n.api_id, n.date
)
SELECT *, 100 * product(link) OVER (PARTITION BY api_id ORDER BY date) AS price_index FROM links
