WITH used (table_name, column_name, key_value) AS (
    SELECT 'stg_inventory', 'product_id', product_id FROM stg_inventory
    UNION ALL SELECT 'stg_inventory', 'warehouse_id', warehouse_id FROM stg_inventory
    UNION ALL SELECT 'brz_inventory_cdc', 'product_id', product_id FROM brz_inventory_cdc
    UNION ALL SELECT 'brz_inventory_cdc', 'warehouse_id', warehouse_id FROM brz_inventory_cdc
    UNION ALL SELECT 'fct_inventory_history', 'fk_product_id', fk_product_id::TEXT FROM fct_inventory_history
    UNION ALL SELECT 'fct_inventory_history', 'fk_warehouse_id', fk_warehouse_id::TEXT FROM fct_inventory_history
), known (column_name, key_value) AS (
    SELECT 'product_id', product_id FROM dim_products_history
    UNION SELECT 'warehouse_id', warehouse_id FROM dim_warehouses
    UNION SELECT 'fk_product_id', pk_id::TEXT FROM dim_products_history
    UNION SELECT 'fk_warehouse_id', warehouse_id_pk::TEXT FROM dim_warehouses
), orphans AS (
    SELECT *, count(*) AS row_count FROM used ANTI JOIN known USING (column_name, key_value) GROUP BY ALL
)
SELECT *, (SELECT min(k.key_value) FROM known k
           WHERE k.column_name = o.column_name AND o.table_name <> 'fct_inventory_history'
             AND upper(trim(k.key_value, ' ')) = upper(trim(o.key_value, ' '))) AS suggested_id
FROM orphans o
