-- The OAuth client ids that active accounts hold.
SELECT DISTINCT a.id AS account_id, a.client_id, d.attribute_value AS claim
FROM account_list a
JOIN account_service_data d ON d.account_id = a.id
WHERE a.status_1 = 'Active' AND d.attribute_id = 4 AND d.attribute_value IS NOT NULL
