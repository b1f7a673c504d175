SELECT run_id,
       CASE WHEN r.request_id IS NOT NULL THEN 'request'
            WHEN r.run_ts IS NOT NULL THEN 'scheduled' END AS started_by,
       count(DISTINCT account_id) AS accounts, count(*) AS responses,
       count(DISTINCT account_id) FILTER (reached AND outcome <> 'ok') AS failed_accounts,
       coalesce(sum(records) FILTER (usable AND feed = 'catalog'), 0)::BIGINT AS catalog_records,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       CASE WHEN r.run_ts IS NULL THEN 'stopped' WHEN failed_accounts = 0 THEN 'clean'
            WHEN catalog_records = 0 THEN 'failed' ELSE 'degraded' END AS state
FROM {{assessed_pages}} LEFT JOIN refresh_runs r USING (run_id)
GROUP BY run_id, r.run_ts, r.request_id
