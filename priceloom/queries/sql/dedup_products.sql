WITH feed_records AS {{typed_records}}
SELECT * FROM {{products_of_records}}
