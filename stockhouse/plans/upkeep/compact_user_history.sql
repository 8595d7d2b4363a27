WITH lasting AS (
    SELECT *, (user_id, name, gender, member_tier, date_of_birth) AS profile FROM dim_user_history
    WHERE user_id IS NOT NULL AND end_date > start_date
), openings AS (
    SELECT DISTINCT profile, start_date AS opened_at FROM lasting v
    WHERE NOT EXISTS (FROM lasting o WHERE o.profile IS NOT DISTINCT FROM v.profile
                                       AND o.start_date < v.start_date AND o.end_date >= v.start_date)
), placed AS (
    SELECT *, (SELECT max(opened_at) FROM openings o
               WHERE o.profile IS NOT DISTINCT FROM v.profile AND opened_at <= v.start_date) AS opened_at
    FROM lasting v
)
SELECT user_id, name, gender, member_tier, date_of_birth, opened_at AS start_date,
       strftime(max(end_date), '%Y-%m-%d %H:%M:%S.%f') AS end_date, bool_or(is_current) AS is_current,
       count(*) AS merged_rows
FROM placed GROUP BY user_id, name, gender, member_tier, date_of_birth, opened_at
