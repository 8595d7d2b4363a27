-- Each page's payload, and whether a page with a smaller id already stores it.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
compared AS (
    SELECT *, nullif(if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), NULL), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM compared
