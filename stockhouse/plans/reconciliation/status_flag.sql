-- uses: reconcile_inventory_job
SELECT status_flag, count(*) AS row_count FROM reconcile_inventory_job GROUP BY status_flag
