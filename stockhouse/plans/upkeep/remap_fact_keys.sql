WITH dropped AS (
    SELECT pk_id, max(pk_id) OVER (PARTITION BY product_id, start_date) AS kept
    FROM dim_products_history QUALIFY pk_id <> kept
)
SELECT f.* REPLACE (coalesce(kept, fk_product_id) AS fk_product_id), pk_id AS dropped_pk_id
FROM fct_inventory_history f LEFT JOIN dropped ON pk_id = fk_product_id
