WITH selected AS (
    SELECT DISTINCT r.request_id, min(c.account_id) AS account_id
    FROM {{validate_refresh_requests}} r
    JOIN {{oauth_claims}} c ON r.mode = 'all' OR list_contains(r.client_ids, c.client_id)
    GROUP BY r.request_id, c.claim
)
SELECT request_id, account_id, oauth_client_id, campaign_id, complete
FROM selected JOIN {{account_credentials}} USING (account_id)
