SELECT * EXCLUDE (upload_date, loaded_at), upload_date AS start_date,
       strftime(lead(upload_date, 1, TIMESTAMP '9999-12-31 23:59:59') OVER in_order, '%Y-%m-%d %H:%M:%S.%f')
           AS end_date,
       lead(upload_date) OVER in_order IS NULL AS is_current
FROM stg_userprofile WHERE user_id IS NOT NULL AND upload_date > '1969-12-31 17:00:00'
WINDOW in_order AS (PARTITION BY user_id ORDER BY upload_date, name NULLS FIRST, gender NULLS FIRST,
                                                  member_tier NULLS FIRST, date_of_birth NULLS FIRST)
