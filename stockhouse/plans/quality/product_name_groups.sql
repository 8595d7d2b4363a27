WITH RECURSIVE names AS (
    SELECT DISTINCT product_id, nullif(lower(trim(product_name, ' ')), '') AS name FROM dim_products_history
), reached (product_id, other) AS (
    SELECT product_id, product_id FROM names
    UNION
    SELECT r.product_id, b.product_id FROM reached r JOIN names a ON a.product_id = r.other JOIN names b USING (name)
)
SELECT product_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY product_id
