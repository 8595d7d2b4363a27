-- uses: validity_interval
SELECT user_id, start_date AS upload_date, CASE WHEN NOT is_current THEN end_date::TIMESTAMP END AS next_upload
FROM validity_interval
