WITH versions AS (
    SELECT * EXCLUDE (upload_date, loaded_at), upload_date AS start_date,
           lead(upload_date, 1, TIMESTAMP '9999-12-31 23:59:59') OVER in_order AS end_date,
           lead(upload_date) OVER in_order IS NULL AS is_current
    FROM stg_userprofile WHERE upload_date > '2024-01-10'
    WINDOW in_order AS (PARTITION BY user_id ORDER BY upload_date, name NULLS FIRST, gender NULLS FIRST,
                                                      member_tier NULLS FIRST, date_of_birth NULLS FIRST)
), stored AS (
    SELECT *, (is_current AND start_date < first_upload) IS TRUE AS closes
    FROM dim_user_history
    LEFT JOIN (SELECT user_id, min(start_date) AS first_upload FROM versions GROUP BY user_id) USING (user_id)
)
SELECT * REPLACE (strftime(end_date, '%Y-%m-%d %H:%M:%S.%f') AS end_date)
FROM (
    SELECT * EXCLUDE (first_upload, closes) REPLACE (
        CASE WHEN closes THEN first_upload ELSE end_date END AS end_date, is_current AND NOT closes AS is_current)
    FROM stored
    UNION ALL
    SELECT * FROM versions ANTI JOIN dim_user_history USING (user_id, start_date)
)
