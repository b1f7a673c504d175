-- Each distinct suggestion record that recommends a price, with the last one it lists.
SELECT DISTINCT run_id, account_id, seq, market_sku AS product_id, fetched_at,
       list_filter(price_suggestion,
                   lambda item: item.type = 'BUYBOX' AND item.price IS NOT NULL)[-1].price
           AS recommended_price
FROM suggestion_records
WHERE market_sku <> 0 AND recommended_price IS NOT NULL
