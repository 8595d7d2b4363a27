-- uses: changes
WITH products AS (
    SELECT DISTINCT ON (product_id) * FROM dim_products_history
    WHERE start_date <= '2024-01-01' AND coalesce(end_date > '2024-01-01', true) ORDER BY pk_id DESC
), warehouses AS (
    SELECT DISTINCT ON (warehouse_id) * FROM dim_warehouses
    WHERE start_date <= '2024-01-01' AND end_date > '2024-01-01' ORDER BY warehouse_id_pk DESC
)
SELECT product_id, warehouse_id, product_name, warehouse_name, level AS stock_level, changed_at, base_price,
       level * base_price AS stock_value
FROM changes LEFT JOIN products USING (product_id) LEFT JOIN warehouses USING (warehouse_id)
WHERE changed_at <= '2024-01-01' AND coalesce(next_change > '2024-01-01', true)
