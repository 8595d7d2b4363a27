-- uses: polled_uploads
SELECT user_id, upload_date, loaded_at, cursor_at,
       CASE WHEN upload_date IS NULL THEN 'unstamped' ELSE 'late' END AS reason,
       (epoch_us(cursor_at) - epoch_us(upload_date)) // 1000000 AS behind_seconds
FROM polled_uploads WHERE upload_date IS NULL OR upload_date <= cursor_at
