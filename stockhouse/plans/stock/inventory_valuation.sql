-- uses: resolved_fact, catalogue
SELECT ['detail', 'warehouse', 'category', 'total'][grouping(warehouse_id, category) + 1] AS scope,
       warehouse_id, category, count(*) AS stock_rows, count(*) FILTER (base_price IS NULL) AS unpriced_rows,
       sum(stock_level)::BIGINT AS units, coalesce(sum(stock_level * base_price), 0)::BIGINT AS stock_value
FROM resolved_fact f LEFT JOIN catalogue USING (product_id)
WHERE f.is_current AND stock_level IS NOT NULL GROUP BY CUBE (warehouse_id, category) HAVING count(*) > 0
