-- uses: reconcile_inventory_job
SELECT * FROM reconcile_inventory_job WHERE status_flag <> '✅ MATCH'
