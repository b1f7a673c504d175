-- Each catalog's products with their place in it, from 0.
SELECT *, row_number() OVER (PARTITION BY run_id, account_id ORDER BY first_seq) - 1 AS position
FROM {{dedup_products}}
