SELECT *, CAST(6 + list_count([price, old_price, vat, recommended_price, sales_percent,
                               fbo_fulfillment_amount, equering_cost]) AS INT) AS field_count
FROM price_history
