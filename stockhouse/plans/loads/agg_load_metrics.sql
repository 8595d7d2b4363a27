-- uses: scd2_products
SELECT count(*) FILTER (action = 'kept') AS rows_kept, count(*) FILTER (action = 'closed') AS rows_closed,
       count(*) FILTER (action = 'inserted') AS rows_inserted
FROM scd2_products
