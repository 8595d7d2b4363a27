-- uses: changes, catalogue
WITH valued AS (
    SELECT product_id, sum(outflow * base_price)::BIGINT AS issued_value
    FROM changes JOIN catalogue USING (product_id) GROUP BY product_id HAVING issued_value > 0
), ranked AS (
    SELECT *, row_number() OVER by_value AS position, sum(issued_value) OVER by_value AS so_far,
           sum(issued_value) OVER () AS overall
    FROM valued WINDOW by_value AS (ORDER BY issued_value DESC, product_id)
)
SELECT product_id, issued_value, position, so_far / overall AS cumulative_share,
       CASE WHEN 100 * (so_far - issued_value) < 80 * overall THEN 'A'
            WHEN 100 * (so_far - issued_value) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
