-- uses: scd2_warehouses
SELECT * EXCLUDE (action) FROM scd2_warehouses
