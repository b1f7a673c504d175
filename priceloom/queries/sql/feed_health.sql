SELECT date, feed, count(*) AS responses,
       count(*) FILTER (outcome = 'transport_error') AS transport_errors,
       count(*) FILTER (outcome = 'http_error') AS http_errors,
       count(*) FILTER (outcome = 'api_error') AS api_errors,
       count(*) FILTER (outcome = 'malformed_body') AS malformed_bodies,
       count(*) FILTER (NOT reached) AS leftovers,
       coalesce(sum(records) FILTER (usable), 0)::BIGINT AS usable_records,
       count(DISTINCT account_id) AS accounts,
       count(DISTINCT account_id) FILTER (outcome <> 'ok') AS accounts_hit,
       avg((outcome <> 'ok')::INT) AS failure_share
FROM (
    SELECT *, (fetched_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Moscow')::DATE AS date
    FROM {{assessed_pages}}
)
GROUP BY ROLLUP (date, feed)
HAVING count(*) > 0
