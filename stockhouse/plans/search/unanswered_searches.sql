-- uses: product_texts
WITH typed AS (
    SELECT array_to_string(regexp_extract_all(lower(search_text), '[^ \t\r\n]+'), ' ') AS wording, opened_product_id
    FROM product_searches
), wordings AS (
    SELECT wording, list_distinct(string_split(wording, ' ')) AS words, count(*) AS searches
    FROM typed WHERE wording != '' GROUP BY wording
), asked AS (
    SELECT wording, len(words) AS word_count, unnest(words) AS word FROM wordings
), held AS (
    SELECT word, product_id FROM (SELECT DISTINCT word FROM asked) JOIN product_texts ON contains(text, word)
), answered AS (
    SELECT wording FROM asked JOIN held USING (word) GROUP BY wording, word_count, product_id HAVING count(*) = word_count
), unknown AS (
    SELECT wording, count(*) AS unknown_words FROM asked ANTI JOIN held USING (word) GROUP BY wording
), favourites AS (
    SELECT wording, opened_product_id, count(*) AS opens FROM typed WHERE opened_product_id IS NOT NULL
    GROUP BY wording, opened_product_id
    QUALIFY row_number() OVER (PARTITION BY wording ORDER BY count(*) DESC, opened_product_id) = 1
)
SELECT wording, searches, CAST(coalesce(unknown_words, 0) AS INTEGER) AS unknown_words,
       opened_product_id AS top_product_id, coalesce(opens, 0) AS top_product_opens
FROM wordings ANTI JOIN answered USING (wording) LEFT JOIN unknown USING (wording) LEFT JOIN favourites USING (wording)
