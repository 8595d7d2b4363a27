-- uses: changes
WITH centred AS (
    SELECT *, median(level::DOUBLE) OVER pair AS median_level FROM changes
    WINDOW pair AS (PARTITION BY product_id, warehouse_id) QUALIFY count(*) OVER pair >= 8
)
SELECT cdc_id, product_id, warehouse_id, level AS new_stock_level, median_level,
       median(abs(level - median_level)) OVER (PARTITION BY product_id, warehouse_id) AS deviation
FROM centred QUALIFY abs(level - median_level) > 10 * greatest(deviation, 1)
