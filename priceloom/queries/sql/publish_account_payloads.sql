SELECT run_id, account_id,
       row_number() OVER (PARTITION BY run_id, account_id ORDER BY first_seq) - 1 AS position,
       CAST(5 + list_count([price, old_price, vat, recommended_price, sales_percent,
                            fbo_fulfillment_amount, equering_cost]) AS INT) AS field_count,
       * EXCLUDE (run_id, account_id, run_ts, request_id, first_seq)
FROM {{snapshot_of_pages}}
