-- uses: unalerted_fact
SELECT product_name, warehouse_name, stock_level FROM unalerted_fact
