-- uses: csv_scan_products, csv_scan_inventory
WITH records AS (
    SELECT 'product' AS feed, 'stg_products.csv' AS file, modified_at, problem,
           product_id IS NULL OR update_at IS NULL AS null_key, base_price IS NULL AS unpriced
    FROM csv_scan_products
    UNION ALL
    SELECT 'inventory', 'stg_inventory.csv', modified_at, problem,
           product_id IS NULL OR warehouse_id IS NULL OR last_stock_check IS NULL, false
    FROM csv_scan_inventory
)
SELECT feed, modified_at,
       concat_ws('_', feed, file, replace(strftime(modified_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', ''))
           AS run_key,
       count(*) AS records, count(problem) AS bad_records,
       count(*) FILTER (problem IS NULL AND null_key) AS null_key_records,
       CASE WHEN count(problem) > 0 THEN 'refuse' WHEN bool_or(unpriced) THEN 'stage_only' ELSE 'load' END AS verdict
FROM records GROUP BY feed, file, modified_at
