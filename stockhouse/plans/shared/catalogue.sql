-- Each product's current version with the greatest key.
SELECT * FROM dim_products_history WHERE is_current
QUALIFY pk_id = max(pk_id) OVER (PARTITION BY product_id)
