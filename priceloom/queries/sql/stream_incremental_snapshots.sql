SELECT * EXCLUDE (run_ts, request_id, first_seq)
FROM {{snapshot_of_pages}}
QUALIFY rank() OVER (PARTITION BY date, api_id ORDER BY run_ts DESC, run_id DESC) = 1
