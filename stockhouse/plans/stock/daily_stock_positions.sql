-- uses: changes
WITH days AS (SELECT unnest(generate_series(DATE '2023-11-02', DATE '2024-01-31', INTERVAL 1 DAY))::DATE AS stock_date)
SELECT stock_date, warehouse_id, count(*) AS products, sum(level)::BIGINT AS units,
       count(*) FILTER (level < 10) AS low_products, count(*) FILTER (level <= 0) AS empty_products
FROM days JOIN changes ON changed_at::DATE <= stock_date AND coalesce(next_change::DATE, 'infinity') > stock_date
GROUP BY ALL
