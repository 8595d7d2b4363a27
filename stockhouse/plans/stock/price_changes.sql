WITH compared AS (
    SELECT *, lag(base_price) OVER (PARTITION BY product_id ORDER BY start_date, pk_id) AS old_price
    FROM dim_products_history
)
SELECT pk_id, product_id, start_date AS changed_at, old_price, base_price AS new_price,
       (base_price - old_price) / nullif(old_price, 0) AS change_ratio,
       max(start_date) FILTER (base_price IS DISTINCT FROM old_price) OVER earlier AS old_price_since
FROM compared
WINDOW earlier AS (PARTITION BY product_id ORDER BY start_date, pk_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY base_price <> old_price
