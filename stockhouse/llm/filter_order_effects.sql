WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents
),
split AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first_id
    FROM texts
),
judged AS (
    SELECT
        part,
        concat(
            if(len(words) < 200, 'A', ''),
            if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
            if(100 * len(regexp_extract_all(text, '[A-Z]')) > 3 * length(text), 'C', ''),
            if(regexp_matches(text, '[#$%&*|]'), 'D', ''),
            if(doc_id > first_id, 'E', '')
        ) AS fails,
        doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
        doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS is_toxic
    FROM split
),
letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
),
steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
),
traced AS (
    SELECT
        *,
        substr(filter_order, step, 1) AS own,
        contains(fails, substr(filter_order, step, 1)) AS fails_here,
        translate(fails, left(filter_order, step - 1), '') != fails AS is_gone
    FROM judged, steps
),
counted AS (
    SELECT
        part,
        filter_order,
        step,
        count(*) FILTER (NOT is_gone AND NOT fails_here) AS kept,
        count(*) FILTER (NOT is_gone AND fails_here) AS removed,
        count(*) FILTER (is_gone AND fails_here) AS redundant,
        count(*) FILTER (fails = own) AS unique_fails,
        count(*) FILTER (NOT is_gone AND fails_here AND is_good) AS good_lost,
        count(*) FILTER (NOT is_gone AND fails_here AND is_toxic) AS toxic_lost,
        own
    FROM traced
    GROUP BY part, filter_order, step, own
)
SELECT * EXCLUDE (own), CAST(sum(removed) OVER (PARTITION BY part, own) AS BIGINT) AS shapley, own AS "filter"
FROM counted
