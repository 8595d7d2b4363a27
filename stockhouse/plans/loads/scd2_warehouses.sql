-- uses: csv_scan_inventory, changed_warehouses
WITH loaded AS (
    SELECT * FROM changed_warehouses WHERE NOT EXISTS (
        FROM csv_scan_inventory WHERE problem IS NOT NULL AND modified_at = (SELECT max(modified_at) FROM inventory_feed)
    )
)
SELECT warehouse_id, warehouse_name, start_date,
       strftime(CASE WHEN closes THEN TIMESTAMP '2024-02-01' ELSE end_date END, '%Y-%m-%d %H:%M:%S.%f') AS end_date,
       is_current AND NOT closes AS is_current, CASE WHEN closes THEN 'closed' ELSE 'kept' END AS action
FROM (SELECT *, is_current AND warehouse_id IN (SELECT warehouse_id FROM loaded) AS closes FROM dim_warehouses)
UNION ALL
SELECT warehouse_id, warehouse_name, TIMESTAMP '2024-02-01', '9999-12-31 23:59:59.000000', true, 'inserted'
FROM loaded
