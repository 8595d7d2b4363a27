SELECT product_id, start_date, product_name, base_price FROM dim_products_history WHERE is_current
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY start_date, product_name NULLS FIRST, base_price) = 1
