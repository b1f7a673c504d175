-- The accounts that each scheduled run with responses should have refreshed.
SELECT r.run_id, a.*
FROM refresh_runs r, {{resolve_accounts}} a
WHERE r.request_id IS NULL AND r.run_id IN (SELECT run_id FROM api_pages)
