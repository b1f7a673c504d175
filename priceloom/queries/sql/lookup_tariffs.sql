SELECT q.run_id, q.account_id, q.batch_no, q.offers AS asked, count(r.seq) AS returned,
       count(DISTINCT r.shop_sku) AS answered, coalesce(sum(len(r.tariffs)), 0)::BIGINT AS items
FROM {{tariff_requests}} q
LEFT JOIN (SELECT DISTINCT * FROM tariff_records) r
       ON r.run_id = q.run_id AND r.account_id = q.account_id
      AND list_contains(q.offer_ids, r.shop_sku)
GROUP BY ALL
