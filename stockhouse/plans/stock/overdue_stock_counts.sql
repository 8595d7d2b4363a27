-- uses: changes, catalogue
WITH past AS (SELECT * FROM changes WHERE changed_at < '2024-02-01'),
valued AS (
    SELECT product_id, sum(outflow * base_price) AS issued FROM past JOIN catalogue USING (product_id)
    GROUP BY product_id HAVING issued > 0
), ranked AS (
    SELECT product_id, 100 * (sum(issued) OVER (ORDER BY issued DESC, product_id) - issued) AS ahead,
           sum(issued) OVER () AS overall
    FROM valued
), counted AS (
    SELECT product_id, warehouse_id, max(last_stock_check) AS last_counted_at
    FROM stg_inventory WHERE stock_level IS NOT NULL AND last_stock_check <= '2024-02-01' GROUP BY ALL
)
SELECT product_id, warehouse_id,
       CASE WHEN ahead < 80 * overall THEN 'A' WHEN ahead < 95 * overall THEN 'B' ELSE 'C' END AS abc_class,
       last_counted_at,
       last_counted_at + to_days(CASE abc_class WHEN 'A' THEN 14 WHEN 'B' THEN 30 ELSE 60 END) AS due_at
FROM (SELECT DISTINCT product_id, warehouse_id FROM past)
LEFT JOIN counted USING (product_id, warehouse_id)
LEFT JOIN ranked USING (product_id)
WHERE due_at IS NULL OR due_at < '2024-02-01'
