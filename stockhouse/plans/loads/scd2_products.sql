-- uses: newest_products, expire_by_key, changed_products
WITH obstacles AS (SELECT * FROM newest_products WHERE problem IS NOT NULL OR base_price IS NULL)
SELECT * EXCLUDE (pk_id) FROM expire_by_key WHERE NOT EXISTS (FROM obstacles)
UNION ALL
SELECT product_id, product_name, category, brand, trunc(base_price)::BIGINT, TIMESTAMP '2024-02-01', NULL, true, 'inserted'
FROM changed_products WHERE NOT EXISTS (FROM obstacles)
UNION ALL
SELECT * EXCLUDE (pk_id), 'kept' FROM dim_products_history WHERE EXISTS (FROM obstacles)
