-- uses: csv_scan_inventory, feed_cells
WITH accepted AS (
    SELECT r.*, names, product_id IS NOT NULL AND warehouse_id IS NOT NULL AND last_stock_check IS NOT NULL AS keyed
    FROM csv_scan_inventory r JOIN feed_cells c ON c.feed = 'inventory' AND c.record_id = r.record_id
    QUALIFY count(problem) OVER (PARTITION BY r.modified_at) = 0
), stated AS (
    SELECT product_id, warehouse_id, last_stock_check,
           last([warehouse_name] ORDER BY modified_at, record_id) FILTER ('warehouse_name' IN names) AS new_name,
           last([stock_level] ORDER BY modified_at, record_id) FILTER ('stock_level' IN names) AS new_level,
           first(update_at ORDER BY modified_at, record_id) AS first_entered
    FROM accepted WHERE keyed GROUP BY product_id, warehouse_id, last_stock_check
)
SELECT product_id, warehouse_id, coalesce(new_name, [warehouse_name])[1] AS warehouse_name,
       coalesce(new_level, [stock_level])[1] AS stock_level, last_stock_check,
       CASE WHEN was_stored THEN update_at ELSE first_entered END AS update_at
FROM (SELECT *, true AS was_stored FROM stg_inventory)
FULL JOIN stated USING (product_id, warehouse_id, last_stock_check)
UNION ALL
SELECT product_id, warehouse_id, warehouse_name, stock_level, last_stock_check, update_at
FROM accepted WHERE NOT keyed
