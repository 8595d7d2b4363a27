-- uses: product_texts
WITH uses AS (
    SELECT term, product_id, count(*) AS occurrences
    FROM (SELECT product_id, unnest(regexp_split_to_array(text, '[ \t\r\n]')) AS term FROM product_texts)
    WHERE term <> '' GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY term) AS product_count,
       occurrences * ln((SELECT count(*) FROM product_texts) / product_count) AS weight
FROM uses
