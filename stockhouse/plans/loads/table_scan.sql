SELECT product_id, product_name, base_price FROM dim_products_history WHERE is_current
