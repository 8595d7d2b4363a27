-- uses: polled_uploads
SELECT polled_at, cursor_at AS start_after, max(upload_date) AS end_at, count(*) AS new_rows,
       strftime(end_at + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S.%f +0700') AS cursor_text,
       strftime(end_at + INTERVAL 7 HOUR, 'stg_user_%Y-%m-%d_%H%M%S.%f_0700') AS run_key
FROM polled_uploads WHERE upload_date > cursor_at GROUP BY polled_at, cursor_at
