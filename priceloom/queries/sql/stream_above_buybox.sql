SELECT run_id, account_id, p.seq AS price_seq, q.seq AS suggestion_seq, product_id, price,
       recommended_price, price / recommended_price AS ratio
FROM {{fetched_prices}} p JOIN {{fetched_quotes}} q USING (run_id, account_id, product_id)
WHERE q.fetched_at BETWEEN p.fetched_at - INTERVAL 2 HOURS AND p.fetched_at + INTERVAL 2 HOURS
  AND recommended_price > 0 AND price > recommended_price
