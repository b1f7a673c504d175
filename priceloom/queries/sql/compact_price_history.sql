WITH variants AS (
    SELECT * EXCLUDE (row_id), count(*) AS copies FROM price_history GROUP BY ALL
), tallies AS (
    SELECT api_id, product_id, date, sum(copies)::BIGINT AS versions, count(*) > 1 AS conflicting
    FROM variants GROUP BY ALL
)
SELECT c.*, versions, conflicting
FROM {{current_rows}} c JOIN tallies USING (api_id, product_id, date)
