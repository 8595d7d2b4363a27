-- uses: changes
SELECT cdc_id, product_id, warehouse_id,
       (SELECT max(pk_id) FROM dim_products_history p
        WHERE p.product_id = c.product_id AND p.start_date <= changed_at
          AND coalesce(p.end_date > changed_at, true)) AS fk_product_id,
       (SELECT max(warehouse_id_pk) FROM dim_warehouses w
        WHERE w.warehouse_id = c.warehouse_id AND w.start_date <= changed_at
          AND w.end_date > changed_at) AS fk_warehouse_id,
       level AS stock_level, changed_at AS start_date, lead(changed_at) OVER in_order AS end_date,
       lead(changed_at) OVER in_order IS NULL AS is_current
FROM changes c WHERE level IS DISTINCT FROM previous_level
WINDOW in_order AS (PARTITION BY product_id, warehouse_id ORDER BY step)
