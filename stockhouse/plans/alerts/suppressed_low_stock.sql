-- uses: changes, catalogue, open_warehouses, agg_last_alert
WITH pairs AS (
    SELECT product_id, warehouse_id, last(level ORDER BY step) AS stock_level,
           max(changed_at) FILTER (level >= 10) AS last_healthy_at
    FROM changes GROUP BY ALL
)
SELECT product_id, warehouse_id, product_name, warehouse_name, stock_level, last_alert_time, last_healthy_at
FROM pairs JOIN catalogue USING (product_id) JOIN open_warehouses USING (warehouse_id)
JOIN agg_last_alert USING (product_name, warehouse_name)
WHERE stock_level < 10 AND last_healthy_at > last_alert_time
