-- uses: unalerted_fact
SELECT product_name, warehouse_name, stock_level AS quantity,
       date_trunc('minute', start_date) + INTERVAL 1 MINUTE AS alerted_at
FROM unalerted_fact WHERE start_date IS NOT NULL
QUALIFY product_name IS NULL OR warehouse_name IS NULL
     OR rank() OVER (PARTITION BY product_name, warehouse_name ORDER BY alerted_at) = 1
