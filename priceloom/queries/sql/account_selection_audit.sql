WITH claims AS (
    SELECT *, min(account_id) OVER (PARTITION BY claim) AS lowest FROM {{oauth_claims}}
), standing AS (
    SELECT account_id, bool_and(lowest < account_id) AS shadowed, min(lowest) AS lowest
    FROM claims GROUP BY account_id
), audited AS (
    SELECT a.id AS account_id, a.client_id,
           CASE WHEN a.status_1 IS DISTINCT FROM 'Active' THEN 'inactive'
                WHEN c.oauth_client_id IS NULL THEN 'no_oauth_id'
                WHEN s.shadowed THEN 'shadowed'
                WHEN c.token IS NULL OR c.campaign_id IS NULL THEN 'incomplete_credentials'
                ELSE 'refreshed' END AS verdict,
           CASE WHEN s.shadowed THEN s.lowest END AS shadowed_by,
           c.campaign_id
    FROM account_list a
    LEFT JOIN {{account_credentials}} c ON c.account_id = a.id
    LEFT JOIN standing s ON s.account_id = a.id
)
SELECT *, verdict = 'refreshed'
          AND count(*) OVER (PARTITION BY verdict, campaign_id) > 1 AS shares_campaign
FROM audited
