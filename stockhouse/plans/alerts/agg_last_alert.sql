SELECT product_name, warehouse_name, max(alerted_at) AS last_alert_time FROM alert_history GROUP BY ALL
