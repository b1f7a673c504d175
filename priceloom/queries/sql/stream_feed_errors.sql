SELECT time_bucket(INTERVAL 15 MINUTES, fetched_at) - to_minutes(earlier) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, feed, count(*) AS responses,
       count(*) FILTER (outcome <> 'ok') AS failed, failed / responses AS failure_share
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {{assessed_pages}})
GROUP BY window_start, feed
