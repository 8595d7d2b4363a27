-- Fact rows with the ids and names that their keys point to.
SELECT f.*, p.product_id, p.product_name, w.warehouse_id, w.warehouse_name
FROM fct_inventory_history f
LEFT JOIN dim_products_history p ON p.pk_id = f.fk_product_id
LEFT JOIN dim_warehouses w ON w.warehouse_id_pk = f.fk_warehouse_id
