SELECT c.account_id, a.client_id, c.token, c.oauth_client_id, c.campaign_id, c.complete
FROM {{account_credentials}} c
JOIN account_list a ON a.id = c.account_id
WHERE c.account_id IN (SELECT min(account_id) FROM {{oauth_claims}} GROUP BY claim)
