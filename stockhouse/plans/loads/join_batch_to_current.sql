-- uses: newest_products, first_current_per_key
SELECT r.* EXCLUDE (modified_at, problem), c.product_id IS NOT NULL AS known,
       c.product_name AS old_name, c.base_price AS old_price
FROM newest_products r LEFT JOIN first_current_per_key c ON c.product_id = r.product_id
WHERE r.product_id IS NOT NULL
