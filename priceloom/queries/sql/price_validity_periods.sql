WITH marked AS (
    SELECT *, row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
              OR old_price IS DISTINCT FROM lag(old_price) OVER w
              OR vat IS DISTINCT FROM lag(vat) OVER w AS starts
    FROM {{current_rows}}
    WINDOW w AS (PARTITION BY api_id, product_id ORDER BY date)
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY api_id, product_id ORDER BY date) AS period
    FROM marked
)
SELECT api_id, product_id, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY api_id, product_id ORDER BY period) AS valid_to,
       max(date) AS last_seen, price, old_price, vat, count(*) AS snapshots
FROM numbered
GROUP BY api_id, product_id, period, price, old_price, vat
