-- uses: changes
WITH pair_days AS (
    SELECT product_id, warehouse_id, level AS stock_level, DATE '2024-01-31' - unnest(range(56))::INT AS day
    FROM changes WHERE changed_at < '2024-02-01' AND coalesce(next_change >= '2024-02-01', true)
), issued AS (
    SELECT product_id, warehouse_id, changed_at::DATE AS day, sum(outflow) AS units FROM changes GROUP BY ALL
)
SELECT product_id, warehouse_id, stock_level, avg(coalesce(units, 0)) AS daily_mean,
       stddev_samp(coalesce(units, 0)) AS daily_stddev, 7 * daily_mean + 1.65 * daily_stddev * sqrt(7) AS reorder_point,
       greatest(stock_level, 0) / nullif(daily_mean, 0) AS days_of_cover
FROM pair_days LEFT JOIN issued USING (product_id, warehouse_id, day) GROUP BY product_id, warehouse_id, stock_level
