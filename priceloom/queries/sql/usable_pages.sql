SELECT run_id, account_id, feed, page_no, outcome, records, next_token, reached, usable
FROM {{assessed_pages}}
