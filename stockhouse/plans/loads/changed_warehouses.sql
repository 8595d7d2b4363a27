-- uses: distinct_warehouses
SELECT d.* FROM distinct_warehouses d
LEFT JOIN dim_warehouses w ON w.warehouse_id = d.warehouse_id AND w.is_current
WHERE (d.warehouse_name = w.warehouse_name) IS NOT TRUE
