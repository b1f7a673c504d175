SELECT request_id, * EXCLUDE (run_ts, request_id, first_seq)
FROM {{snapshot_of_pages}}
SEMI JOIN (SELECT * FROM {{resolve_refresh_requests}} WHERE complete) USING (request_id, account_id)
QUALIFY rank() OVER (PARTITION BY date, api_id ORDER BY run_ts DESC, run_id DESC) = 1
