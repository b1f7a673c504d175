WITH catalogs AS (
    SELECT run_id, account_id, bool_or(reached AND outcome <> 'ok') AS failed,
           sum(records) FILTER (usable) AS entries
    FROM {{assessed_pages}} WHERE feed = 'catalog' GROUP BY ALL
)
SELECT run_id, account_id, campaign_id,
       CASE WHEN failed IS NULL THEN 'not_fetched' WHEN failed THEN 'failed'
            WHEN entries > 0 THEN 'bad_entries' ELSE 'empty' END AS cause
FROM {{scheduled_selection}}
LEFT JOIN catalogs USING (run_id, account_id)
ANTI JOIN (SELECT * FROM {{decode_catalog_pages}} WHERE valid) USING (run_id, account_id)
WHERE complete
