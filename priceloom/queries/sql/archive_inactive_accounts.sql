WITH active AS (SELECT id FROM account_list WHERE status_1 = 'Active'),
stored AS (
    SELECT 'api_pages' AS table_name, account_id IN (FROM active) AS is_live,
           account_id::VARCHAR AS owner,
           (fetched_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Moscow')::DATE AS date
    FROM api_pages
    UNION ALL
    SELECT 'price_history',
           api_id IN (SELECT attribute_value FROM account_service_data
                      WHERE attribute_id = 5 AND account_id IN (FROM active)),
           api_id, date
    FROM price_history
)
SELECT table_name, CASE WHEN is_live THEN 'live' ELSE 'archive' END AS place, owner, date,
       count(*) AS row_count
FROM stored GROUP BY ALL
