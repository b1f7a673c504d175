SELECT request_id, received_at,
       CASE WHEN mode = 'invalid' THEN 'refused' WHEN count(run_id) = 0 THEN 'unserved'
            ELSE 'served' END AS state,
       count(run_id) AS runs,
       (epoch_us(min(run_ts)) - epoch_us(received_at)) // 1000000 AS seconds_to_start,
       (epoch_us(min(landed_at)) - epoch_us(received_at)) // 1000000 AS seconds_to_finish
FROM {{validate_refresh_requests}} LEFT JOIN refresh_runs USING (request_id)
GROUP BY request_id, received_at, mode
