SELECT p.product_name, w.warehouse_name, stock_level
FROM stg_inventory LEFT JOIN dim_products_history p USING (product_id) LEFT JOIN dim_warehouses w USING (warehouse_id)
