SELECT run_id, account_id, product_id, position, position // 1000 AS batch_no,
       position // 100000 AS quota_window, run_ts + to_hours(quota_window) AS not_before
FROM {{numbered_products}} LEFT JOIN refresh_runs USING (run_id)
