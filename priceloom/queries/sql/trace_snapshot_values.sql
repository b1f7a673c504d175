WITH responses AS MATERIALIZED (
    SELECT run_id, account_id, feed, page_no, fetched_at, reached, outcome FROM {{assessed_pages}}
), priced AS MATERIALIZED {{decode_price_pages}},
offered AS (
    SELECT *, 'price' AS field, price AS given FROM priced
    UNION ALL BY NAME SELECT *, 'old_price' AS field, old_price AS given FROM priced
    UNION ALL BY NAME SELECT *, 'vat' AS field, 0 AS given FROM priced
    UNION ALL BY NAME
    SELECT *, 'recommended_price' AS field, price AS given
    FROM {{decode_suggestion_pages}} WHERE kind = 'BUYBOX'
    UNION ALL BY NAME
    SELECT *, CASE kind WHEN 'FEE' THEN 'sales_percent'
                        WHEN 'FULFILLMENT' THEN 'fbo_fulfillment_amount'
                        WHEN 'AGENCY_COMMISSION' THEN 'equering_cost' END AS field,
           CASE kind WHEN 'FULFILLMENT' THEN amount ELSE "percent" END AS given
    FROM {{decode_tariff_pages}}
), cells AS (
    SELECT run_id, account_id, product_id, offer_id,
           unnest(['price', 'old_price', 'vat', 'recommended_price', 'sales_percent',
                   'fbo_fulfillment_amount', 'equering_cost']) AS field,
           unnest([price, old_price, vat, recommended_price, sales_percent,
                   fbo_fulfillment_amount, equering_cost]) AS value,
           unnest(['prices', 'prices', 'prices', 'suggestions', 'tariffs', 'tariffs', 'tariffs'])
               AS feed
    FROM {{price_snapshot}}
), traced AS (
    SELECT c.* EXCLUDE (offer_id), count(o.page_no) AS candidates,
           max({page_no: page_no, record_pos: record_pos, item_pos: item_pos}) AS origin
    FROM cells c LEFT JOIN offered o
      ON o.run_id = c.run_id AND o.account_id = c.account_id AND o.product_id = c.product_id
     AND o.field = c.field AND given IS NOT NULL AND coalesce(o.offer_id, c.offer_id) = c.offer_id
    GROUP BY ALL
), whole AS (
    SELECT run_id, account_id, feed, true AS is_whole
    FROM responses ANTI JOIN {{resume_unfinished_scans}} USING (run_id, account_id, feed)
    GROUP BY ALL HAVING NOT bool_or(reached AND outcome <> 'ok')
)
SELECT t.run_id, t.account_id, product_id, field, value, t.feed,
       CASE WHEN value IS NOT NULL THEN 'set' WHEN candidates > 0 THEN 'unknown_vat'
            WHEN is_whole THEN 'not_given' ELSE 'feed_incomplete' END AS state,
       candidates, origin.page_no, origin.record_pos, origin.item_pos, fetched_at
FROM traced t LEFT JOIN whole USING (run_id, account_id, feed)
LEFT JOIN responses r ON r.run_id = t.run_id AND r.account_id = t.account_id AND r.feed = t.feed
                     AND r.page_no = origin.page_no
