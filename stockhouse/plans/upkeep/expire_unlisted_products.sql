-- uses: csv_scan_products
WITH listed AS (SELECT product_id FROM csv_scan_products WHERE product_id IS NOT NULL)
SELECT pk_id, product_id, start_date, CASE WHEN closes THEN TIMESTAMP '2024-02-01' ELSE end_date END AS end_date,
       is_current AND NOT closes AS is_current, CASE WHEN closes THEN 'closed' ELSE 'kept' END AS action
FROM (SELECT *, is_current AND EXISTS (FROM listed) AND product_id NOT IN (FROM listed) AS closes
      FROM dim_products_history)
