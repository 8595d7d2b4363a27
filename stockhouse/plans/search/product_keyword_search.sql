-- uses: product_texts
WITH searches AS (
    SELECT search, string_split(search, ' ') AS words
    FROM unnest(['kettle', 'organic tea', '500 ml', 'compact kitchen', 'café', 'หม้อ', '100%']) AS asked (search)
)
SELECT search, row_number() OVER (hits ORDER BY instr(text, words[1]), length(text), product_id)::INT AS position,
       product_id, product_name, count(*) OVER hits AS total_matches
FROM searches JOIN product_texts ON list_bool_and([contains(text, word) FOR word IN words])
WINDOW hits AS (PARTITION BY search) QUALIFY position <= 20
