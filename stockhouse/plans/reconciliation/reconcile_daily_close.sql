-- uses: changes, resolved_fact
WITH closes AS (
    SELECT unnest(generate_series(TIMESTAMP '2024-01-01 12:00:00', TIMESTAMP '2024-01-31 12:00:00', INTERVAL 1 DAY))
        AS closed_at
), logged AS (
    SELECT closed_at, product_id, warehouse_id, level AS log_level
    FROM closes JOIN changes ON changed_at <= closed_at AND coalesce(next_change, 'infinity') > closed_at
), fact AS (
    SELECT closed_at, product_id, warehouse_id, first(stock_level ORDER BY start_date DESC, stock_level) AS fact_level
    FROM closes JOIN resolved_fact ON start_date <= closed_at AND coalesce(end_date, 'infinity') > closed_at
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND stock_level IS NOT NULL GROUP BY ALL
)
SELECT closed_at::DATE AS close_date, warehouse_id, count(*) FILTER (log_level = fact_level) AS matched,
       count(*) FILTER (log_level <> fact_level) AS mismatched, count(*) FILTER (fact_level IS NULL) AS log_only,
       count(*) FILTER (log_level IS NULL) AS fact_only
FROM logged FULL JOIN fact USING (closed_at, product_id, warehouse_id) GROUP BY ALL
