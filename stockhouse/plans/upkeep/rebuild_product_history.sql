WITH states AS (
    SELECT *, (product_name, category, brand, base_price) AS state FROM stg_products
    WHERE product_id IS NOT NULL AND update_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, update_at
                               ORDER BY product_name DESC, category DESC, brand DESC, base_price DESC) = 1
), starts AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY update_at)
)
SELECT product_id, row_number() OVER in_order::INT AS version_no, product_name, category, brand, base_price,
       update_at AS start_date, lead(update_at) OVER in_order AS end_date, end_date IS NULL AS is_current
FROM starts WINDOW in_order AS (PARTITION BY product_id ORDER BY update_at)
