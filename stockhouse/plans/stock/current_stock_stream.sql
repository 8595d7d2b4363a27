-- uses: changes
SELECT product_id, warehouse_id, level AS stock_level, changed_at, cdc_id,
       min(level) OVER (PARTITION BY product_id, warehouse_id) AS min_level
FROM changes QUALIFY next_change IS NULL
