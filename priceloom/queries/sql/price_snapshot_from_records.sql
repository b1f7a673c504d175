WITH feed_records AS MATERIALIZED {{typed_records}}
SELECT * EXCLUDE (run_ts, request_id, first_seq) FROM {{snapshot_of_records}}
