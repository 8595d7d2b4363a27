-- The records of the newest product delivery.
-- uses: csv_scan_products
SELECT * FROM csv_scan_products WHERE modified_at = (SELECT max(modified_at) FROM product_feed)
