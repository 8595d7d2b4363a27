-- uses: table_append, stamp_load_time
SELECT * FROM table_append
UNION ALL
SELECT * REPLACE (alerted_at + INTERVAL 1 MINUTE AS alerted_at) FROM stamp_load_time
WHERE product_name IS NULL OR warehouse_name IS NULL
