WITH kept AS (
    SELECT *, count(*) OVER same_start - 1 AS dropped_rows,
           bool_or(is_current) OVER (PARTITION BY product_id) AS on_sale
    FROM dim_products_history
    WINDOW same_start AS (PARTITION BY product_id, start_date) QUALIFY pk_id = max(pk_id) OVER same_start
), chained AS (
    SELECT *, lead(start_date) OVER (PARTITION BY product_id ORDER BY start_date) AS next_start,
           next_start IS NULL AND on_sale AS new_flag,
           CASE WHEN NOT new_flag THEN coalesce(next_start, end_date) END AS new_end
    FROM kept
)
SELECT pk_id, product_id, start_date, new_end AS end_date, new_flag AS is_current,
       new_end IS DISTINCT FROM chained.end_date OR new_flag <> chained.is_current AS changed, dropped_rows
FROM chained
