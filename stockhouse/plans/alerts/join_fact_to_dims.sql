-- uses: resolved_fact
SELECT product_name, warehouse_name, stock_level, is_current FROM resolved_fact
