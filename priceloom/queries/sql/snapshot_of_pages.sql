-- Snapshot rows and their origin, from the raw responses.
WITH feed_records AS MATERIALIZED {{page_records}}
SELECT * FROM {{snapshot_of_records}}
