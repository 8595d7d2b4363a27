-- uses: changes
WITH low AS (SELECT product_id, warehouse_id, min(changed_at) AS first_low_at FROM changes WHERE level < 10 GROUP BY ALL),
named AS (
    SELECT low.*,
           (SELECT last(product_name ORDER BY pk_id) FROM dim_products_history p
            WHERE p.product_id = low.product_id AND start_date <= first_low_at
              AND coalesce(end_date > first_low_at, true)) AS product_name,
           (SELECT last(warehouse_name ORDER BY warehouse_id_pk) FROM dim_warehouses w
            WHERE w.warehouse_id = low.warehouse_id AND start_date <= first_low_at
              AND end_date > first_low_at) AS warehouse_name
    FROM low
)
SELECT product_id, warehouse_id, first_low_at,
       min(alerted_at) FILTER (alerted_at >= first_low_at) AS first_alert_at,
       (epoch_us(first_alert_at) - epoch_us(first_low_at)) // 1000000 AS delay_seconds,
       CASE WHEN product_name IS NULL OR warehouse_name IS NULL THEN 'unnamed'
            WHEN first_alert_at IS NULL THEN 'no_alert'
            WHEN delay_seconds <= 60 THEN 'on_time' ELSE 'late' END AS outcome
FROM named LEFT JOIN alert_history USING (product_name, warehouse_name)
GROUP BY product_id, warehouse_id, first_low_at, product_name, warehouse_name
