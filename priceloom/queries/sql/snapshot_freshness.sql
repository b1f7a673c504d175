SELECT account_id, client_id, campaign_id, max(date) AS last_date,
       ((SELECT max(date) FROM price_history) - max(date))::INT AS days_behind,
       CASE WHEN max(date) IS NULL THEN 'never'
            WHEN max(date) < (SELECT max(date) FROM price_history) THEN 'stale'
            ELSE 'current' END AS state
FROM {{resolve_accounts}} LEFT JOIN price_history ON api_id = campaign_id
WHERE complete
GROUP BY account_id, client_id, campaign_id
