-- uses: changed_products
SELECT * EXCLUDE (closes) REPLACE (
           CASE WHEN closes THEN TIMESTAMP '2024-02-01' ELSE end_date END AS end_date,
           is_current AND NOT closes AS is_current),
       CASE WHEN closes THEN 'closed' ELSE 'kept' END AS action
FROM (SELECT *, is_current AND product_id IN (SELECT product_id FROM changed_products) AS closes
      FROM dim_products_history)
