WITH classed AS (
    SELECT r.run_id, r.account_id, r.feed,
           CASE WHEN coalesce(r.market_sku, 0) = 0
                  OR (feed = 'prices' AND r.price IS NULL)
                  OR (feed = 'suggestions' AND coalesce(len(r.price_suggestion), 0) = 0)
                  OR (feed = 'tariffs' AND coalesce(len(r.tariffs), 0) = 0)
                  OR (feed = 'tariffs' AND coalesce(r.shop_sku, '') = '') THEN 'invalid'
                WHEN p.product_id IS NULL THEN 'outside_catalog'
                WHEN feed = 'tariffs' AND r.shop_sku <> p.offer_id THEN 'other_offer'
                ELSE 'matched' END AS kind
    FROM {{typed_records}} r
    LEFT JOIN {{dedup_products}} p
           ON p.run_id = r.run_id AND p.account_id = r.account_id AND p.product_id = r.market_sku
    WHERE feed <> 'catalog'
)
SELECT run_id, account_id, feed, count(*) AS records,
       count(*) FILTER (kind = 'invalid') AS invalid,
       count(*) FILTER (kind = 'outside_catalog') AS outside_catalog,
       count(*) FILTER (kind = 'other_offer') AS other_offer,
       count(*) FILTER (kind = 'matched') AS matched
FROM classed GROUP BY ALL
