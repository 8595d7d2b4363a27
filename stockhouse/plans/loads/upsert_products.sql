-- uses: csv_scan_products, feed_cells
WITH accepted AS (
    SELECT r.*, names, product_id IS NOT NULL AND update_at IS NOT NULL AS keyed
    FROM csv_scan_products r JOIN feed_cells c ON c.feed = 'product' AND c.record_id = r.record_id
    QUALIFY count(problem) OVER (PARTITION BY r.modified_at) = 0
), stated AS (
    SELECT product_id, update_at,
           last([product_name] ORDER BY modified_at, record_id) FILTER ('product_name' IN names) AS new_name,
           last([category] ORDER BY modified_at, record_id) FILTER ('category' IN names) AS new_category,
           last([brand] ORDER BY modified_at, record_id) FILTER ('brand' IN names) AS new_brand,
           last([base_price] ORDER BY modified_at, record_id) FILTER ('base_price' IN names) AS new_price
    FROM accepted WHERE keyed GROUP BY product_id, update_at
)
SELECT product_id, coalesce(new_name, [product_name])[1] AS product_name,
       coalesce(new_category, [category])[1] AS category, coalesce(new_brand, [brand])[1] AS brand,
       coalesce(new_price, [base_price])[1] AS base_price, update_at
FROM stg_products FULL JOIN stated USING (product_id, update_at)
UNION ALL
SELECT product_id, product_name, category, brand, base_price, update_at FROM accepted WHERE NOT keyed
