-- Each record's cells by column name, or the problem that makes it bad.
-- uses: feed_cells
WITH named AS (
    SELECT *, CASE WHEN cells IS NOT NULL THEN map(names, list_resize(cells, len(names))) END AS found
    FROM feed_cells
), checked AS (
    SELECT *, CASE
        WHEN cells IS NULL THEN 'shape'
        WHEN feed = 'product' AND NOT regexp_full_match(found['base_price'], '-?\d{1,15}(\.\d+)?') THEN 'number'
        WHEN feed = 'inventory' AND NOT regexp_full_match(found['stock_level'], '-?\d{1,18}') THEN 'number'
        WHEN len([t FOR t IN [found['update_at'], CASE WHEN feed = 'inventory' THEN found['last_stock_check'] END]
                  IF t IS DISTINCT FROM strftime(try_strptime(t, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')]) > 0
            THEN 'time'
    END AS problem
    FROM named
)
SELECT feed, record_id, modified_at, names, problem, CASE WHEN problem IS NULL THEN found END AS cell
FROM checked
