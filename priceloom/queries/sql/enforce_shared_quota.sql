WITH RECURSIVE batches AS MATERIALIZED (
    SELECT quota::BIGINT AS quota, p.run_id, p.account_id, position // size AS batch_no, run_ts,
           count(DISTINCT position) AS asked, count(r.seq) AS returned
    FROM {{numbered_products}} p
    JOIN refresh_runs USING (run_id)
    LEFT JOIN (SELECT DISTINCT * FROM suggestion_records) r
           ON r.run_id = p.run_id AND r.account_id = p.account_id AND r.market_sku = p.product_id,
    (VALUES (100000, 1000), (50, 20)) AS quotas(quota, size)
    GROUP BY ALL
), queued AS MATERIALIZED (
    SELECT *, row_number() OVER queue AS turn, sum(asked) OVER queue AS total
    FROM batches WINDOW queue AS (PARTITION BY quota, account_id ORDER BY run_ts, run_id, batch_no)
), blocked AS MATERIALIZED (
    -- The last request that must have left the hour before this one fits.
    SELECT q.*, (SELECT max(e.turn) FROM queued e
                 WHERE e.quota = q.quota AND e.account_id = q.account_id
                   AND q.total - e.total + e.asked > q.quota) AS blocker
    FROM queued q
), walk AS (
    SELECT quota, account_id, turn, [run_ts] AS times FROM blocked WHERE turn = 1
    UNION ALL
    SELECT b.quota, b.account_id, b.turn,
           list_append(times, greatest(run_ts, times[-1], times[blocker] + INTERVAL 1 HOUR))
    FROM walk w JOIN blocked b
      ON b.quota = w.quota AND b.account_id = w.account_id AND b.turn = w.turn + 1
), sent AS MATERIALIZED (
    SELECT * EXCLUDE (times), times[-1] AS sent_at
    FROM queued JOIN walk USING (quota, account_id, turn)
)
SELECT quota, run_id, account_id, batch_no, sent_at, asked, returned,
       (SELECT sum(e.asked) FROM sent e
        WHERE e.quota = s.quota AND e.account_id = s.account_id AND e.turn <= s.turn
          AND e.sent_at > s.sent_at - INTERVAL 1 HOUR)::BIGINT AS hour_load
FROM sent s
