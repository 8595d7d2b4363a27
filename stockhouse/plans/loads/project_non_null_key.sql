-- uses: newest_counts
SELECT warehouse_id, warehouse_name FROM newest_counts WHERE warehouse_id IS NOT NULL
