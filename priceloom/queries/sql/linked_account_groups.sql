WITH RECURSIVE held AS (
    SELECT DISTINCT * FROM account_service_data
    WHERE attribute_id IN (3, 4, 5) AND attribute_value <> ''
      AND account_id IN (SELECT id FROM account_list)
), links AS (
    SELECT DISTINCT a.account_id AS one, b.account_id AS other
    FROM held a JOIN held b USING (attribute_id, attribute_value)
), reach(id, reached) AS (
    SELECT id, id FROM account_list
    UNION
    SELECT r.id, l.other FROM reach r JOIN links l ON l.one = r.reached
), grouped AS (
    SELECT id, min(reached) AS group_id FROM reach GROUP BY id
)
SELECT id AS account_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       count(DISTINCT client_id) OVER (PARTITION BY group_id) AS tenants
FROM grouped JOIN account_list USING (id)
