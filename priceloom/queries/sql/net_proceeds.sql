WITH terms AS (
    SELECT *, coalesce(vat, 0) AS rate, coalesce(fbo_fulfillment_amount, 0) AS fixed,
           coalesce(sales_percent, 0) + coalesce(equering_cost, 0) AS share
    FROM {{latest_prices}}
)
SELECT api_id, product_id, date, price, price * rate / (1 + rate) AS vat_amount,
       price * share / 100 + fixed AS fees, price - vat_amount - fees AS net,
       CASE WHEN recommended_price > 0
            THEN recommended_price - recommended_price * rate / (1 + rate)
                 - (recommended_price * share / 100 + fixed) END AS net_at_recommended,
       vat IS NULL OR sales_percent IS NULL OR equering_cost IS NULL AS estimated
FROM terms
