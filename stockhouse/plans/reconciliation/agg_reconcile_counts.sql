-- uses: reconcile_inventory_job
SELECT count(*) AS total_count, count(*) FILTER (status_flag = '✅ MATCH') AS match_count,
       total_count - match_count AS error_count
FROM reconcile_inventory_job
