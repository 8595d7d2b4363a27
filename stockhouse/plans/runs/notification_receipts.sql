-- uses: notification_outbox
WITH answered AS (
    SELECT message_id, drain_no, body,
           CASE WHEN drain_no = 1 AND message_id[1] IN ('0', '1', '2', '3') THEN NULL
                WHEN body = '' THEN 400 WHEN length(body) > 1000 THEN 413 ELSE 200 END AS status
    FROM notification_outbox, (VALUES (1), (2)) AS drains (drain_no)
)
SELECT message_id, drain_no,
       CASE WHEN status = 200 THEN 'sent' WHEN status IS NULL THEN 'unreachable' ELSE 'rejected' END AS outcome,
       status,
       CASE WHEN status IS NULL THEN 'connection lost' WHEN status = 400 THEN 'ข้อความว่าง: ' || message_id
            WHEN status = 413 THEN 'too long: ' || length(body) END AS reason
FROM answered
QUALIFY lag(status) OVER (PARTITION BY message_id ORDER BY drain_no) IS DISTINCT FROM 200
