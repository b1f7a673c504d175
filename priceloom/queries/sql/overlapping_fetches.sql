WITH fetches AS (
    SELECT run_id, account_id, min(fetched_at) AS began, max(fetched_at) AS ended
    FROM (
        SELECT run_id, account_id, fetched_at FROM api_pages
        UNION ALL SELECT run_id, account_id, fetched_at FROM {{typed_records}}
    )
    GROUP BY ALL
)
SELECT account_id, a.run_id AS run_a, b.run_id AS run_b,
       greatest(a.began, b.began) AS overlap_start, least(a.ended, b.ended) AS overlap_end
FROM fetches a JOIN fetches b USING (account_id)
WHERE a.run_id < b.run_id AND overlap_start <= overlap_end
