-- uses: changes
WITH low AS (
    SELECT *, step - row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY step) AS episode
    FROM changes WHERE level < 10
)
SELECT first(cdc_id ORDER BY step) AS first_cdc_id, product_id, warehouse_id, min(changed_at) AS started_at,
       last(next_change ORDER BY step) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_seconds,
       count(*) AS changes, min(level) AS min_level
FROM low GROUP BY product_id, warehouse_id, episode
