-- uses: join_batch_to_current
SELECT * EXCLUDE (known, old_name, old_price) FROM join_batch_to_current
WHERE NOT known OR product_name IS DISTINCT FROM old_name OR base_price IS DISTINCT FROM old_price
