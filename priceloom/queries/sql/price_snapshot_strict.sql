WITH faults AS (
    SELECT run_id, account_id FROM {{record_faults}}
    UNION
    SELECT run_id, account_id FROM {{assessed_pages}}
    WHERE reached AND outcome = 'malformed_body' AND is_object
)
SELECT * FROM {{price_snapshot}} ANTI JOIN faults USING (run_id, account_id)
