SELECT pk_id, product_id,
       CASE WHEN product_name IS NOT NULL THEN lower(concat(product_name, ' ', brand, ' ', category)) END
           AS search_text
FROM dim_products_history
