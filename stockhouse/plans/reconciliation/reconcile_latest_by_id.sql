-- uses: changes, resolved_fact
WITH staged AS (
    SELECT product_id, warehouse_id, first(stock_level ORDER BY last_stock_check DESC, stock_level) AS stg_stock
    FROM stg_inventory WHERE stock_level IS NOT NULL GROUP BY ALL
), logged AS (
    SELECT product_id, warehouse_id, level AS brz_stock FROM changes WHERE next_change IS NULL
), fact AS (
    SELECT product_id, warehouse_id, first(stock_level ORDER BY start_date DESC, stock_level) AS fct_stock
    FROM resolved_fact WHERE is_current AND stock_level IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN stg_stock IS NULL OR brz_stock IS NULL OR fct_stock IS NULL THEN 'MISSING_DATA'
               WHEN stg_stock = brz_stock AND brz_stock = fct_stock THEN 'MATCH' ELSE 'MISMATCH' END AS status
FROM staged FULL JOIN logged USING (product_id, warehouse_id) FULL JOIN fact USING (product_id, warehouse_id)
WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
