WITH pooled AS (
    SELECT user_id, name, gender, member_tier, date_of_birth, start_date, 'history' AS source FROM dim_user_history
    UNION ALL
    SELECT user_id, name, gender, member_tier, date_of_birth, upload_date, 'upload' FROM stg_userprofile
), kept AS (
    SELECT * FROM pooled WHERE user_id IS NOT NULL AND start_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, start_date
                               ORDER BY source, name DESC, gender DESC, member_tier DESC, date_of_birth DESC) = 1
)
SELECT * EXCLUDE (source),
       strftime(lead(start_date, 1, TIMESTAMP '9999-12-31 23:59:59') OVER in_order, '%Y-%m-%d %H:%M:%S.%f') AS end_date,
       lead(start_date) OVER in_order IS NULL AS is_current, source
FROM kept WINDOW in_order AS (PARTITION BY user_id ORDER BY start_date)
