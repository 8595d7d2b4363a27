-- uses: changes
SELECT s.product_id, s.warehouse_id, last_stock_check, stock_level AS counted_level, level AS log_level,
       changed_at AS log_changed_at, stock_level - level AS difference
FROM stg_inventory s
LEFT JOIN changes c ON c.product_id = s.product_id AND c.warehouse_id = s.warehouse_id
      AND changed_at <= last_stock_check AND coalesce(next_change, 'infinity') > last_stock_check
WHERE s.product_id IS NOT NULL AND s.warehouse_id IS NOT NULL AND stock_level IS NOT NULL
  AND last_stock_check IS NOT NULL
