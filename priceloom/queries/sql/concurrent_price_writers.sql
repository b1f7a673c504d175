WITH taken AS (
    SELECT NULL AS asked_by, account_id AS account FROM {{resolve_accounts}} WHERE complete
    UNION ALL
    SELECT request_id, account_id FROM {{resolve_refresh_requests}} WHERE complete
)
SELECT request_id, * EXCLUDE (run_ts, request_id, first_seq)
FROM {{snapshot_of_pages}}
SEMI JOIN taken ON account_id = account AND request_id IS NOT DISTINCT FROM asked_by
QUALIFY rank() OVER (PARTITION BY date, account_id ORDER BY run_ts DESC, run_id DESC) = 1
