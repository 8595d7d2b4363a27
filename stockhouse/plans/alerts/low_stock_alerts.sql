-- uses: format_stock_alert
SELECT product_name, warehouse_name, stock_level, NULL::TIMESTAMP AS last_alert_time, message
FROM format_stock_alert
ANTI JOIN (SELECT * FROM alert_history WHERE alerted_at IS NOT NULL) USING (product_name, warehouse_name)
