-- uses: catalogue
WITH staged AS (
    SELECT * FROM stg_products WHERE product_id IS NOT NULL AND update_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY update_at DESC, product_name DESC,
                                                                category DESC, brand DESC, base_price DESC) = 1
)
SELECT product_id, 'differs' AS status, s.product_name IS DISTINCT FROM c.product_name AS name_differs,
       s.category IS DISTINCT FROM c.category AS category_differs, s.brand IS DISTINCT FROM c.brand AS brand_differs,
       s.base_price IS DISTINCT FROM c.base_price AS price_differs
FROM staged s JOIN catalogue c USING (product_id)
WHERE name_differs OR category_differs OR brand_differs OR price_differs
UNION ALL BY NAME
SELECT product_id, 'not_current' AS status FROM staged ANTI JOIN catalogue USING (product_id)
UNION ALL BY NAME
SELECT product_id, 'not_staged' AS status FROM catalogue ANTI JOIN staged USING (product_id)
