-- uses: changed_products
SELECT * FROM dim_products_history SEMI JOIN changed_products USING (product_id)
