WITH RECURSIVE answers AS MATERIALIZED (
    SELECT run_id, account_id, feed, page_token, outcome, records, next_token
    FROM {{assessed_pages}}
    WHERE paged
    QUALIFY row_number() OVER (PARTITION BY run_id, account_id, feed, page_token
                               ORDER BY page_no) = 1
), calls AS (
    SELECT *, [page_token] AS sent FROM answers WHERE page_token = ''
    UNION ALL
    SELECT a.*, list_append(c.sent, a.page_token)
    FROM calls c JOIN answers a USING (run_id, account_id, feed)
    WHERE a.page_token = c.next_token AND NOT list_contains(c.sent, c.next_token)
)
SELECT run_id, account_id, feed, len(sent) - 1 AS call_no, page_token, outcome, records FROM calls
