-- The four record tables as one, each record once.
SELECT DISTINCT *, 'catalog' AS feed FROM catalog_entries
UNION ALL BY NAME SELECT DISTINCT *, 'prices' AS feed FROM price_records
UNION ALL BY NAME SELECT DISTINCT *, 'suggestions' AS feed FROM suggestion_records
UNION ALL BY NAME SELECT DISTINCT *, 'tariffs' AS feed FROM tariff_records
