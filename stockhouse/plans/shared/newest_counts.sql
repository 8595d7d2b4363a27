-- The records of the newest inventory delivery.
-- uses: csv_scan_inventory
SELECT * FROM csv_scan_inventory WHERE modified_at = (SELECT max(modified_at) FROM inventory_feed)
