-- uses: resolved_fact
WITH pairs AS (
    SELECT warehouse_id, product_id, min(stock_level) AS stock_level FROM resolved_fact
    WHERE is_current AND stock_level < 10 AND product_id IS NOT NULL AND warehouse_id IS NOT NULL GROUP BY ALL
)
SELECT warehouse_id, row_number() OVER (warehouse ORDER BY stock_level, product_id)::INT AS position,
       product_id, stock_level, count(*) OVER warehouse AS low_products,
       count(*) FILTER (stock_level <= 0) OVER warehouse AS empty_products
FROM pairs WINDOW warehouse AS (PARTITION BY warehouse_id) QUALIFY position <= 10
