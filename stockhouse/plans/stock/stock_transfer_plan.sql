-- uses: changes
WITH needs AS (
    SELECT product_id, warehouse_id, 10 - level AS units,
           sum(10 - level) OVER (PARTITION BY product_id ORDER BY level, warehouse_id) AS so_far
    FROM changes WHERE next_change IS NULL AND level < 10
), spares AS (
    SELECT product_id, warehouse_id, level - 20 AS units,
           sum(level - 20) OVER (PARTITION BY product_id ORDER BY level DESC, warehouse_id) AS so_far
    FROM changes WHERE next_change IS NULL AND level > 20
)
SELECT product_id, s.warehouse_id AS from_warehouse_id, n.warehouse_id AS to_warehouse_id,
       (least(n.so_far, s.so_far) - greatest(n.so_far - n.units, s.so_far - s.units))::BIGINT AS quantity
FROM needs n JOIN spares s USING (product_id) WHERE quantity > 0
