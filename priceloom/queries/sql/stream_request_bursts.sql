WITH calls AS (
    SELECT unnest(client_ids) AS client_id, received_at FROM {{validate_refresh_requests}}
), pauses AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY client_id ORDER BY received_at)
                            + INTERVAL 300 SECONDS AS starts
    FROM calls
), bursts AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY client_id ORDER BY received_at) AS burst
    FROM pauses
)
SELECT client_id, min(received_at) AS burst_start, max(received_at) AS burst_end,
       count(*) AS requests
FROM bursts GROUP BY client_id, burst
