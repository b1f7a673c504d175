SELECT p.*, q.recommended_price, q.fetched_at AS recommended_at
FROM {{fetched_prices}} p
LEFT JOIN {{fetched_quotes}} q
       ON q.account_id = p.account_id AND q.product_id = p.product_id
      AND q.fetched_at BETWEEN p.fetched_at - INTERVAL 48 HOURS AND p.fetched_at
QUALIFY row_number() OVER (PARTITION BY p.run_id, p.account_id, p.seq
                           ORDER BY q.fetched_at DESC, q.run_id DESC, q.seq DESC) = 1
