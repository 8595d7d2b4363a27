-- uses: newest_products
SELECT product_id, product_name, category, brand, trunc(base_price)::BIGINT AS base_price
FROM newest_products WHERE problem IS NULL
