-- uses: changes
WITH visits AS (
    SELECT s.opened_product_id AS product_id, CAST(s.searched_at AS DATE) AS visit_date,
           CAST(sum(CASE WHEN c.level < 0 THEN 0 ELSE c.level END) AS BIGINT) AS stock
    FROM product_searches s
    LEFT JOIN changes c ON c.product_id = s.opened_product_id
        AND c.changed_at <= s.searched_at AND s.searched_at < coalesce(c.next_change, TIMESTAMP 'infinity')
    WHERE s.opened_product_id IS NOT NULL
    GROUP BY s.search_id, s.opened_product_id, s.searched_at
)
SELECT product_id, visit_date, count(*) AS visits, count(*) FILTER (stock IS NULL) AS unknown_visits,
       count(*) FILTER (stock = 0) AS sold_out_visits, count(*) FILTER (stock BETWEEN 1 AND 9) AS low_visits,
       min(stock) AS min_stock
FROM visits
GROUP BY product_id, visit_date
