SELECT warehouse_id, date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (new_stock_level < 10) AS low_changes, min(new_stock_level) AS min_level
FROM (SELECT DISTINCT * FROM brz_inventory_cdc WHERE warehouse_id IS NOT NULL) GROUP BY ALL
