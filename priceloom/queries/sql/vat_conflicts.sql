WITH declared AS (
    SELECT product_id, last(vat ORDER BY date) AS rate
    FROM {{current_rows}} WHERE product_id <> 0 AND vat IS NOT NULL GROUP BY api_id, product_id
), backed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id, rate) AS backers FROM declared
)
SELECT product_id, count(*) AS campaigns, list(DISTINCT rate ORDER BY rate) AS rates,
       last(rate ORDER BY backers, rate) AS majority_rate, count(*) - max(backers) AS dissenters
FROM backed GROUP BY product_id HAVING count(DISTINCT rate) > 1
