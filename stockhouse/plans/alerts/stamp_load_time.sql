-- uses: unalerted_fact
SELECT product_name, warehouse_name, stock_level AS quantity, TIMESTAMP '2024-02-01' AS alerted_at
FROM unalerted_fact
