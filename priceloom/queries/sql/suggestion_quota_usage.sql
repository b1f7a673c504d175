WITH loads AS (
    SELECT *, (fetched_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Moscow')::DATE AS date,
           count(*) OVER (PARTITION BY account_id ORDER BY epoch_us(fetched_at)
                          RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW) AS hour_load
    FROM (SELECT DISTINCT run_id, account_id, seq, fetched_at FROM suggestion_records)
)
SELECT account_id, date, count(*) AS records, count(DISTINCT run_id) AS runs,
       max(hour_load) AS peak_load,
       first(fetched_at ORDER BY hour_load DESC, fetched_at) AS peak_at,
       peak_load > 100000 AS over_quota
FROM loads GROUP BY account_id, date
