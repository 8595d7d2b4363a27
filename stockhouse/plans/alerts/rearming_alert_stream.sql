-- uses: changes
WITH looking_back AS (
    SELECT *, coalesce(max(step) FILTER (level < 10) OVER earlier, -1) AS last_low,
           coalesce(max(step) FILTER (level >= 20) OVER earlier, 0) AS last_refill
    FROM changes
    WINDOW earlier AS (PARTITION BY product_id, warehouse_id ORDER BY step
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT cdc_id, product_id, warehouse_id, level AS stock_level, changed_at AS alerted_at,
       row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY step)::INT AS alert_no
FROM looking_back WHERE level < 10 AND last_refill > last_low
