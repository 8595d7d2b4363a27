-- The raw records of both feeds as cell texts, with null for a missing value or a wrong shape.
WITH raw AS (
    SELECT 'product' AS feed, * FROM product_feed
    UNION ALL
    SELECT 'inventory', * FROM inventory_feed
), split AS (
    SELECT feed, record_id, modified_at, string_split(header, ',') AS names,
           regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') AS well_quoted,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS quoted
    FROM raw
), unquoted AS (
    SELECT *, [CASE WHEN c LIKE '"%' THEN replace(substr(c, 2, length(c) - 2), '""', '"') ELSE c END
               FOR c IN quoted] AS texts
    FROM split
)
SELECT feed, record_id, modified_at, names,
       CASE WHEN well_quoted AND len(texts) <= len(names)
            THEN [CASE WHEN t NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN t END FOR t IN texts]
       END AS cells
FROM unquoted
