SELECT count(*) AS new_rows,
       strftime(coalesce(max(upload_date), TIMESTAMP '2024-01-10') + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S.%f +0700') AS cursor
FROM stg_userprofile
WHERE upload_date > '2024-01-10'
