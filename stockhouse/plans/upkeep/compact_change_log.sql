-- uses: changes
SELECT cdc_id, product_id, warehouse_id, level AS new_stock_level, changed_at,
       CASE WHEN changed_at >= TIMESTAMP '2024-01-01' THEN 'recent'
            WHEN row_number() OVER (era ORDER BY step DESC) = 1 THEN 'opening'
            WHEN row_number() OVER (era ORDER BY level, step) = 1 THEN 'lowest' END AS reason
FROM changes WINDOW era AS (PARTITION BY product_id, warehouse_id, changed_at >= TIMESTAMP '2024-01-01')
QUALIFY reason IS NOT NULL
