SELECT product_name, warehouse_name, min(new_stock_level) AS stock_level
FROM brz_inventory_cdc LEFT JOIN dim_products_history USING (product_id) LEFT JOIN dim_warehouses USING (warehouse_id)
GROUP BY ALL
