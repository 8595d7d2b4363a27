SELECT user_id, upload_date, strftime(upload_date + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S.%f +0700') AS cursor_text
FROM stg_userprofile
