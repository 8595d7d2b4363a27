WITH once AS (SELECT *, count(*) AS copies FROM brz_inventory_cdc GROUP BY ALL),
in_log_order AS (SELECT *, max(changed_at) OVER (ORDER BY cdc_id) AS newest FROM once)
SELECT changed_at::DATE AS change_date, sum(copies)::BIGINT AS log_rows, sum(copies - 1)::BIGINT AS redelivered_rows,
       count(*) FILTER (product_id IS NULL OR warehouse_id IS NULL OR new_stock_level IS NULL) AS unusable_changes,
       count(*) FILTER (changed_at < newest) AS late_changes,
       max((epoch_us(newest) - epoch_us(changed_at)) // 1000000) AS worst_delay_seconds
FROM in_log_order GROUP BY change_date
