-- Log rows with both ids and a level, once each, with their place among their pair's changes.
SELECT *, lag(level) OVER in_order AS previous_level,
       greatest(coalesce(lag(level) OVER in_order - level, 0), 0) AS outflow,
       lead(changed_at) OVER in_order AS next_change,
       row_number() OVER in_order AS step
FROM (
    SELECT DISTINCT cdc_id, product_id, warehouse_id, new_stock_level AS level, changed_at
    FROM brz_inventory_cdc
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND new_stock_level IS NOT NULL
)
WINDOW in_order AS (PARTITION BY product_id, warehouse_id ORDER BY changed_at, cdc_id)
