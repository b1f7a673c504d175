WITH failures AS (
    SELECT DISTINCT run_id, account_id, true AS failed
    FROM {{assessed_pages}} WHERE reached AND outcome <> 'ok'
), versions AS (
    SELECT date, api_id, run_id, count(*) AS row_count, count(price) AS priced_rows,
           sum(price) AS price_sum, run_ts, CASE WHEN count(failed) = 0 THEN 1 ELSE 3 END AS choice
    FROM {{snapshot_of_pages}} LEFT JOIN failures USING (run_id, account_id)
    GROUP BY date, api_id, run_id, run_ts
    UNION ALL
    SELECT date, api_id, NULL, count(*), count(price), sum(price), NULL, 2
    FROM price_history GROUP BY date, api_id
)
SELECT * EXCLUDE (run_ts, choice)
FROM versions
QUALIFY row_number() OVER (PARTITION BY date, api_id ORDER BY choice, run_ts DESC, run_id DESC) = 1
