SELECT api_id, date, count(*) AS products, count(ratio) AS compared,
       count(ratio) FILTER (price > recommended_price) AS above,
       count(ratio) FILTER (price = recommended_price) AS equal,
       count(ratio) FILTER (price < recommended_price) AS below,
       avg(ratio) AS mean_ratio, median(ratio) AS median_ratio
FROM (
    SELECT *,
           CASE WHEN price > 0 AND recommended_price > 0 THEN price / recommended_price END AS ratio
    FROM {{current_rows}}
)
GROUP BY ALL
