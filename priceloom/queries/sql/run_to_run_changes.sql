WITH snapshot AS MATERIALIZED {{price_snapshot_from_records}},
steps AS (
    SELECT run_id, account_id,
           lag(run_id) OVER (PARTITION BY account_id ORDER BY run_ts, run_id) AS previous_run_id
    FROM (SELECT DISTINCT run_id, account_id FROM snapshot) JOIN refresh_runs USING (run_id)
), previous AS (
    SELECT t.run_id, s.* EXCLUDE (run_id)
    FROM steps t JOIN snapshot s ON s.run_id = t.previous_run_id AND s.account_id = t.account_id
), compared AS (
    SELECT run_id, account_id, product_id,
           CASE WHEN o.offer_id IS NULL THEN 'insert' WHEN n.offer_id IS NULL THEN 'delete'
                ELSE 'update' END AS change,
           list_where(
               ['offer_id', 'price', 'old_price', 'vat', 'recommended_price', 'sales_percent',
                'fbo_fulfillment_amount', 'equering_cost'],
               [n.offer_id IS DISTINCT FROM o.offer_id,
                n.price IS DISTINCT FROM o.price,
                n.old_price IS DISTINCT FROM o.old_price,
                n.vat IS DISTINCT FROM o.vat,
                n.recommended_price IS DISTINCT FROM o.recommended_price,
                n.sales_percent IS DISTINCT FROM o.sales_percent,
                n.fbo_fulfillment_amount IS DISTINCT FROM o.fbo_fulfillment_amount,
                n.equering_cost IS DISTINCT FROM o.equering_cost]
           ) AS differing
    FROM snapshot n FULL JOIN previous o USING (run_id, account_id, product_id)
)
SELECT run_id, account_id, product_id, previous_run_id, change,
       CASE WHEN change = 'update' THEN differing ELSE [] END AS changed_columns
FROM compared JOIN steps USING (run_id, account_id)
WHERE len(differing) > 0
