-- uses: resolved_fact
SELECT product_name, warehouse_name, stock_level,
       concat_ws(chr(10), '⚠️ ALARM: Low Stock!', '--------------------',
                 '📦 Product: ' || coalesce(product_name, 'None'),
                 '🏭 Warehouse: ' || coalesce(warehouse_name, 'None'),
                 '📉 Qty: ' || stock_level, '--------------------', '') AS message
FROM resolved_fact WHERE is_current AND stock_level < 10
