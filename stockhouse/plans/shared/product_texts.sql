-- The search text of each named product.
-- uses: catalogue
SELECT product_id, product_name, lower(concat(product_name, ' ', brand, ' ', category)) AS text
FROM catalogue WHERE product_name IS NOT NULL
