-- uses: csv_scan_inventory
SELECT modified_at, product_id, warehouse_id, last_stock_check, count(*) AS records,
       count(DISTINCT [stock_level]) AS distinct_levels, first(stock_level ORDER BY record_id) AS first_level,
       last(stock_level ORDER BY record_id) AS last_level, max(record_id) AS winning_record_id
FROM csv_scan_inventory
WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND last_stock_check IS NOT NULL
GROUP BY ALL HAVING distinct_levels > 1
