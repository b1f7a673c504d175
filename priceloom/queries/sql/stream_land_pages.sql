SELECT DISTINCT run_id, account_id, feed, page_no, fetched_at, outcome,
       CASE WHEN outcome = 'ok' THEN feed ELSE 'quarantine' END AS destination,
       strlen(body) AS body_bytes
FROM api_pages JOIN {{usable_pages}} USING (run_id, account_id, feed, page_no)
