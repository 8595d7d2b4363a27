-- uses: scd2_products
SELECT * EXCLUDE (action) FROM scd2_products
