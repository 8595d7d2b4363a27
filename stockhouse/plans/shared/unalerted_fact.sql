-- Low current fact rows whose names have no timed alert.
-- uses: resolved_fact
SELECT * FROM resolved_fact
ANTI JOIN (SELECT * FROM alert_history WHERE alerted_at IS NOT NULL) USING (product_name, warehouse_name)
WHERE is_current AND stock_level < 10
