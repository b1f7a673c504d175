WITH present AS (
    SELECT api_id, date, count(DISTINCT product_id) AS products FROM price_history GROUP BY ALL
), expected AS (
    SELECT api_id,
           unnest(generate_series(min(date), (SELECT max(date) FROM present),
                                  INTERVAL 1 DAY))::DATE AS date
    FROM present GROUP BY api_id
), missing AS (
    SELECT *, date - (row_number() OVER (PARTITION BY api_id ORDER BY date))::INT AS stretch
    FROM expected ANTI JOIN present USING (api_id, date)
), gaps AS (
    SELECT api_id, min(date) AS gap_start, max(date) AS gap_end, count(*)::INT AS days
    FROM missing GROUP BY api_id, stretch
)
SELECT g.*, gap_end = (SELECT max(date) FROM present) AS ongoing, p.products AS products_before
FROM gaps g JOIN present p ON p.api_id = g.api_id AND p.date = g.gap_start - 1
