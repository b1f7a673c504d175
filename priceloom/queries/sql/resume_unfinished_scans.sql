WITH scans AS (
    SELECT *, count(*) FILTER (usable) OVER scan AS pages_kept,
           coalesce(sum(records) OVER scan, 0)::BIGINT AS records_kept,
           list(page_token) OVER scan AS sent
    FROM {{assessed_pages}}
    WHERE paged AND reached
    WINDOW scan AS (PARTITION BY run_id, account_id, feed)
    QUALIFY page_no = max(page_no) OVER scan
)
SELECT run_id, account_id, feed,
       CASE WHEN outcome <> 'ok' THEN outcome
            WHEN list_contains(sent, next_token) THEN 'cursor_loop'
            ELSE 'unfinished' END AS reason,
       CASE WHEN outcome <> 'ok' THEN page_no
            WHEN reason = 'unfinished' THEN page_no + 1 END AS resume_page_no,
       CASE WHEN outcome <> 'ok' THEN page_token
            WHEN reason = 'unfinished' THEN next_token END AS resume_token,
       pages_kept, records_kept
FROM scans
WHERE outcome <> 'ok' OR next_token IS NOT NULL
