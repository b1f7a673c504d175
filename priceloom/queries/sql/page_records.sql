-- The list elements of usable responses, shaped like the record tables.
WITH elements AS (
    SELECT run_id, account_id, feed, page_no, unnest(elements) AS element,
           CAST(generate_subscripts(elements, 1) - 1 AS INT) AS record_pos
    FROM {{assessed_pages}}
    WHERE usable
)
SELECT * EXCLUDE (element),
       row_number() OVER (PARTITION BY run_id, account_id, feed
                          ORDER BY page_no, record_pos) - 1 AS seq,
       'READY' AS status,
       CASE feed WHEN 'catalog' THEN json_extract_string(element, '$.offer.shopSku')
                 ELSE json_extract_string(element, '$.shopSku') END AS shop_sku,
       TRY_CAST(CASE feed WHEN 'catalog' THEN json_extract(element, '$.mapping.marketSku')
                          ELSE json_extract(element, '$.marketSku') END::VARCHAR
                AS BIGINT) AS market_sku,
       CASE WHEN len(json_keys(element, '$.price')) > 0 THEN {
           'value': json_extract_string(element, '$.price.value')::DOUBLE,
           'discount_base': json_extract_string(element, '$.price.discountBase')::DOUBLE,
           'vat': json_extract_string(element, '$.price.vat')::INT
       } END AS price,
       from_json(json_extract(element, '$.priceSuggestion'),
                 '[{"type": "VARCHAR", "price": "DOUBLE"}]') AS price_suggestion,
       from_json(json_extract(element, '$.tariffs'),
                 '[{"type": "VARCHAR", "percent": "DOUBLE", "amount": "DOUBLE"}]') AS tariffs
FROM elements
