-- uses: feed_cells
WITH known AS (SELECT DISTINCT feed, unnest(names) AS column_name FROM feed_cells),
texts AS (SELECT *, cells[list_position(names, column_name)] AS text FROM feed_cells JOIN known USING (feed))
SELECT feed, modified_at, column_name, bool_or(column_name IN names) AS in_header, count(cells) AS records,
       count(cells) - count(text) AS missing, count(DISTINCT text) AS distinct_values,
       max(length(text))::INT AS max_length
FROM texts GROUP BY ALL
