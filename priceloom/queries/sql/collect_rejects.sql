WITH pages AS MATERIALIZED {{assessed_pages}},
found AS (
    SELECT run_id, account_id, feed, page_no, outcome AS reason, http_status
    FROM pages WHERE reached AND outcome <> 'ok'
    UNION ALL BY NAME
    SELECT * FROM {{record_faults}}
    UNION ALL BY NAME
    SELECT DISTINCT run_id, account_id, 'empty_catalog' AS reason
    FROM pages
    ANTI JOIN (SELECT * FROM {{decode_catalog_pages}} WHERE valid) USING (run_id, account_id)
    UNION ALL BY NAME
    SELECT run_id, account_id, 'incomplete_credentials' AS reason
    FROM {{scheduled_selection}} WHERE NOT complete
)
SELECT run_id, account_id, feed, page_no, reason, coalesce(occurrences, 1) AS occurrences,
       CASE reason
           WHEN 'transport_error' THEN 'the call got no answer'
           WHEN 'http_error' THEN 'the call was answered with HTTP status ' || http_status
           WHEN 'api_error' THEN 'the marketplace reported an error'
           WHEN 'malformed_body' THEN 'the body is not a complete response'
           WHEN 'bad_catalog_entry' THEN 'catalog entries lack a product id or an offer id'
           WHEN 'unknown_vat' THEN 'price records have a VAT code without a known rate'
           WHEN 'empty_catalog' THEN 'no usable catalog entry was fetched'
           ELSE 'the account lacks one of its three credentials'
       END AS detail
FROM found
