SELECT account_id, (received_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Moscow')::DATE AS date,
       campaign_id, count(*) AS requests, min(received_at) AS first_requested_at,
       max(received_at) AS last_requested_at,
       last(request_id ORDER BY received_at, request_id) AS last_request_id
FROM {{resolve_refresh_requests}}
JOIN (SELECT DISTINCT request_id, received_at FROM refresh_requests) USING (request_id)
WHERE complete
GROUP BY ALL
