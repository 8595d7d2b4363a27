-- uses: reconcile_inventory_job
SELECT grouping(warehouse_name) = 1 AS is_total, warehouse_name, count(*) AS total_count,
       count(*) FILTER (status_flag = '✅ MATCH') AS match_count,
       count(*) FILTER (status_flag = '❌ MISMATCH') AS mismatch_count,
       count(*) FILTER (status_flag = '⚠️ MISSING_DATA') AS missing_count,
       match_count / total_count AS match_rate, coalesce(sum(abs(stg_stock - fct_stock)), 0)::BIGINT AS units_apart
FROM reconcile_inventory_job GROUP BY ROLLUP (warehouse_name) HAVING count(*) > 0
