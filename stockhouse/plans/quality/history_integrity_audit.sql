WITH pooled (dimension, entity_id, start_date, end_date, is_current) AS (
    SELECT 'product', product_id, start_date, end_date, is_current FROM dim_products_history
    UNION ALL SELECT 'warehouse', warehouse_id, start_date, end_date, is_current FROM dim_warehouses
    UNION ALL SELECT 'user', user_id::TEXT, start_date, end_date, is_current FROM dim_user_history
), marked AS (
    SELECT *, coalesce(end_date, 'infinity') AS ends, ends <= start_date AS is_empty,
           max(ends) OVER (PARTITION BY dimension, entity_id, is_empty ORDER BY start_date, ends
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM pooled WHERE entity_id IS NOT NULL
)
SELECT dimension, entity_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (is_empty) AS empty_versions,
       count(*) FILTER (NOT is_empty AND start_date < reached) AS overlap_count,
       count(*) FILTER (NOT is_empty AND start_date > reached) AS gap_count,
       count(*) FILTER (is_current <> (end_date IS NULL OR year(end_date) = 9999)) AS flag_errors
FROM marked GROUP BY ALL HAVING current_rows <> 1 OR empty_versions + overlap_count + gap_count + flag_errors > 0
