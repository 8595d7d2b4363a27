-- uses: resolved_fact, catalogue, open_warehouses
SELECT fk_product_id AS old_product_key, coalesce(pk_id, fk_product_id) AS new_product_key,
       fk_warehouse_id AS old_warehouse_key, coalesce(warehouse_id_pk, fk_warehouse_id) AS new_warehouse_key,
       stock_level, f.start_date
FROM resolved_fact f LEFT JOIN catalogue USING (product_id) LEFT JOIN open_warehouses USING (warehouse_id)
WHERE f.is_current AND (pk_id <> fk_product_id OR warehouse_id_pk <> fk_warehouse_id)
