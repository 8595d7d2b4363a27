-- uses: filter_time_window
SELECT user_id, min(upload_date) AS first_upload FROM filter_time_window GROUP BY user_id
