WITH versions (dimension, name, id, is_current) AS (
    SELECT 'product', product_name, product_id, is_current FROM dim_products_history
    UNION ALL
    SELECT 'warehouse', warehouse_name, warehouse_id, is_current FROM dim_warehouses
)
SELECT dimension, name, count(DISTINCT id) AS id_count, count(DISTINCT id) FILTER (is_current) AS current_id_count,
       min(id) AS first_id, max(id) AS last_id
FROM versions WHERE name IS NOT NULL GROUP BY ALL HAVING id_count > 1
