WITH RECURSIVE pooled AS (
    SELECT user_id, name, date_of_birth FROM stg_userprofile
    UNION SELECT user_id, name, date_of_birth FROM dim_user_history
), people AS (
    SELECT DISTINCT user_id, nullif(trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' '), '') AS name, date_of_birth
    FROM pooled WHERE user_id IS NOT NULL
), reached (user_id, other) AS (
    SELECT user_id, user_id FROM people
    UNION
    SELECT r.user_id, b.user_id
    FROM reached r JOIN people a ON a.user_id = r.other JOIN people b USING (name, date_of_birth)
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY user_id
