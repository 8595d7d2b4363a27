-- uses: changes, catalogue
WITH pairs AS (
    SELECT product_id, warehouse_id, arg_max(level, step) AS stock_level,
           coalesce(sum(level - previous_level) FILTER (changed_at >= '2024-01-04'), 0)::BIGINT AS units_in
    FROM changes WHERE changed_at < '2024-02-01' GROUP BY product_id, warehouse_id
    HAVING min(changed_at) < '2024-01-04' AND NOT bool_or(outflow > 0 AND changed_at >= '2024-01-04')
)
SELECT pairs.*, stock_level * base_price AS stock_value
FROM pairs LEFT JOIN catalogue USING (product_id) WHERE stock_level > 0
