WITH RECURSIVE offers AS MATERIALIZED (
    SELECT DISTINCT api_id, offer_id, product_id FROM price_history WHERE product_id <> 0
), links AS MATERIALIZED (
    SELECT DISTINCT a.product_id AS one, b.product_id AS other
    FROM offers a JOIN offers b USING (api_id, offer_id) WHERE offer_id <> ''
), reach(product_id, reached) AS (
    SELECT product_id, product_id FROM offers
    UNION
    SELECT r.product_id, l.other FROM reach r JOIN links l ON l.one = r.reached
), grouped AS (
    SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
)
SELECT DISTINCT product_id, group_id, group_size,
       count(DISTINCT api_id) OVER (PARTITION BY group_id) AS campaigns
FROM grouped JOIN offers USING (product_id)
