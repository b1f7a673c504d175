-- Each account's greatest value of every credential.
SELECT account_id,
       max(attribute_value) FILTER (attribute_id = 3) AS token,
       max(attribute_value) FILTER (attribute_id = 4) AS oauth_client_id,
       max(attribute_value) FILTER (attribute_id = 5) AS campaign_id,
       token IS NOT NULL AND oauth_client_id IS NOT NULL AND campaign_id IS NOT NULL AS complete
FROM account_service_data
GROUP BY account_id
