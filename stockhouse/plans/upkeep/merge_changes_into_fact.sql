-- uses: changes, catalogue, open_warehouses, resolved_fact
WITH due AS (
    SELECT product_id, warehouse_id, pk_id, warehouse_id_pk, level, changed_at
    FROM changes JOIN catalogue USING (product_id) JOIN open_warehouses USING (warehouse_id)
    LEFT JOIN (SELECT * FROM resolved_fact WHERE is_current) f USING (product_id, warehouse_id)
    WHERE next_change IS NULL GROUP BY ALL
    HAVING bool_and(f.start_date IS NULL OR changed_at > f.start_date) AND bool_or(stock_level IS DISTINCT FROM level)
), marked AS (
    SELECT *, (is_current AND changed_at IS NOT NULL) IS TRUE AS closes
    FROM resolved_fact LEFT JOIN due USING (product_id, warehouse_id)
)
SELECT fk_product_id, fk_warehouse_id, stock_level, is_current AND NOT closes AS is_current, start_date,
       CASE WHEN closes THEN changed_at ELSE end_date END AS end_date,
       CASE WHEN closes THEN 'closed' ELSE 'kept' END AS action
FROM marked
UNION ALL
SELECT pk_id, warehouse_id_pk, level, true, changed_at, NULL, 'inserted' FROM due
