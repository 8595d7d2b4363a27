SELECT * FROM dim_products_history WHERE is_current
