-- uses: newest_products, catalogue
WITH delivered AS (
    SELECT * FROM newest_products WHERE product_id IS NOT NULL
    QUALIFY record_id = max(record_id) OVER (PARTITION BY product_id)
)
SELECT product_id,
       CASE WHEN pk_id IS NULL THEN 'new' WHEN record_id IS NULL THEN 'absent'
            WHEN d.product_name IS DISTINCT FROM c.product_name AND d.base_price IS DISTINCT FROM c.base_price
                THEN 'renamed_and_repriced'
            WHEN d.product_name IS DISTINCT FROM c.product_name THEN 'renamed'
            WHEN d.base_price IS DISTINCT FROM c.base_price THEN 'repriced'
            WHEN d.brand IS DISTINCT FROM c.brand OR d.category IS DISTINCT FROM c.category THEN 'untracked'
            ELSE 'unchanged' END AS change,
       c.product_name AS old_name, d.product_name AS new_name, c.base_price AS old_price, d.base_price AS new_price
FROM delivered d FULL JOIN catalogue c USING (product_id)
