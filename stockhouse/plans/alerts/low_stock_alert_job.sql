-- uses: low_stock_alerts
SELECT * FROM low_stock_alerts
