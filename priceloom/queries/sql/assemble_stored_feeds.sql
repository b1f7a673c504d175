SELECT * FROM {{price_snapshot_from_records}}
