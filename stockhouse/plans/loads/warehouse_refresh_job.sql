-- uses: newest_products, newest_counts, product_feed_job, inventory_feed_job, scd2_users, unalerted_fact
WITH products AS (SELECT * FROM newest_products QUALIFY count(problem) OVER () = 0),
counts AS (SELECT * FROM newest_counts QUALIFY count(problem) OVER () = 0),
new_states AS (
    SELECT DISTINCT product_id, update_at, CASE WHEN product_id IS NULL OR update_at IS NULL THEN record_id END
    FROM products ANTI JOIN stg_products USING (product_id, update_at)
), new_counts AS (
    SELECT DISTINCT product_id, warehouse_id, last_stock_check,
           CASE WHEN product_id IS NULL OR warehouse_id IS NULL OR last_stock_check IS NULL THEN record_id END
    FROM counts ANTI JOIN stg_inventory USING (product_id, warehouse_id, last_stock_check)
), searchable AS (
    SELECT product_id FROM product_feed_job WHERE is_current GROUP BY product_id HAVING count(*) = 1
), account (table_name, rows_before, rows_inserted, rows_closed) AS (
    SELECT 'stg_products', count(*), (SELECT count(*) FROM new_states), 0 FROM stg_products
    UNION ALL
    SELECT 'stg_inventory', count(*), (SELECT count(*) FROM new_counts), 0 FROM stg_inventory
    UNION ALL
    SELECT 'dim_products_history', count(*), (SELECT count(*) FROM product_feed_job) - count(*),
           (SELECT count(*) FROM product_feed_job WHERE NOT is_current) - count(*) FILTER (NOT is_current)
    FROM dim_products_history
    UNION ALL
    SELECT 'dim_warehouses', count(*), (SELECT count(*) FROM inventory_feed_job) - count(*),
           (SELECT count(*) FROM inventory_feed_job WHERE NOT is_current) - count(*) FILTER (NOT is_current)
    FROM dim_warehouses
    UNION ALL
    SELECT 'dim_user_history', count(*) FILTER (action <> 'inserted'), count(*) FILTER (action = 'inserted'),
           count(*) FILTER (action = 'closed')
    FROM scd2_users
    UNION ALL
    SELECT 'product_search_index', 0, count(*), 0 FROM searchable
    UNION ALL
    SELECT 'alert_history', count(*), (SELECT count(*) FROM unalerted_fact), 0 FROM alert_history
)
SELECT *, rows_before + rows_inserted AS rows_after FROM account
