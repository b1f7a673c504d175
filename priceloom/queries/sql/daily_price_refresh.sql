SELECT * EXCLUDE (run_id, account_id, run_ts, request_id, first_seq)
FROM {{snapshot_of_pages}}
WHERE request_id IS NULL
  AND account_id IN (SELECT account_id FROM {{resolve_accounts}} WHERE complete)
QUALIFY rank() OVER (PARTITION BY date, api_id ORDER BY run_ts DESC, run_id DESC) = 1
