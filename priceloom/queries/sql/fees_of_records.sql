-- Each offer's three fees, from the enclosing statement's feed_records.
SELECT run_id, account_id, market_sku AS product_id, shop_sku AS offer_id,
       last(item.percent ORDER BY seq, item_pos)
           FILTER (item.type = 'FEE' AND item.percent IS NOT NULL) AS sales_percent,
       last(item.amount ORDER BY seq, item_pos)
           FILTER (item.type = 'FULFILLMENT' AND item.amount IS NOT NULL) AS fbo_fulfillment_amount,
       last(item.percent ORDER BY seq, item_pos)
           FILTER (item.type = 'AGENCY_COMMISSION' AND item.percent IS NOT NULL) AS equering_cost
FROM (
    SELECT *, unnest(tariffs) AS item, generate_subscripts(tariffs, 1) AS item_pos
    FROM feed_records WHERE feed = 'tariffs' AND market_sku <> 0 AND shop_sku <> ''
)
GROUP BY run_id, account_id, market_sku, shop_sku
