WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
terms AS (
    SELECT
        is_item,
        id,
        unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
        )) AS term
    FROM texts
    WHERE id IS NOT NULL
),
uses AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY id, term
),
corpus AS (
    SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM uses
),
norms AS (
    SELECT doc_id, 100 - 90 + (90 * sum(tf) * n_documents) // n_terms AS norm
    FROM uses, corpus
    GROUP BY doc_id, n_documents, n_terms
),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
    FROM uses, corpus
    GROUP BY term, n_documents
),
scores AS (
    SELECT item_id, doc_id, CAST(sum(weight * ((1000000000 * tf) // (1000 * tf + 8 * norm))) AS BIGINT) AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item)
    JOIN uses USING (term)
    JOIN weights USING (term)
    JOIN norms USING (doc_id)
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
