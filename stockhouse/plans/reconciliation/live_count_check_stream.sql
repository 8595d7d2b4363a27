-- uses: changes
WITH counts AS (
    SELECT DISTINCT product_id, warehouse_id, last_stock_check, stock_level AS counted_level FROM stg_inventory
)
SELECT s.*, cdc_id, level AS log_level, counted_level - level AS difference
FROM (SELECT * FROM counts WHERE COLUMNS(*) IS NOT NULL) s
LEFT JOIN changes c ON c.product_id = s.product_id AND c.warehouse_id = s.warehouse_id
      AND changed_at BETWEEN last_stock_check - INTERVAL 60 MINUTE AND last_stock_check
