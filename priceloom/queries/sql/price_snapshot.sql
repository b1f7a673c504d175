SELECT * EXCLUDE (run_ts, request_id, first_seq) FROM {{snapshot_of_pages}}
