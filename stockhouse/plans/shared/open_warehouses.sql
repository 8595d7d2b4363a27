-- Each warehouse's current version with the greatest key.
SELECT * FROM dim_warehouses WHERE is_current
QUALIFY warehouse_id_pk = max(warehouse_id_pk) OVER (PARTITION BY warehouse_id)
