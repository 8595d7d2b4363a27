-- Each upload with the hourly poll that first sees it and the cursor before that poll.
SELECT *, greatest(TIMESTAMP '1969-12-31 17:00:00', max(upload_date) OVER earlier_polls) AS cursor_at
FROM (SELECT *, date_trunc('hour', loaded_at) + INTERVAL 1 HOUR AS polled_at FROM stg_userprofile)
WINDOW earlier_polls AS (ORDER BY polled_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING)
