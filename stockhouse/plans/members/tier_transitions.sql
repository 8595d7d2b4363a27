WITH states AS (
    SELECT user_id, upload_date, max(lower(trim(member_tier, ' '))) AS to_tier FROM stg_userprofile
    WHERE user_id IS NOT NULL AND upload_date IS NOT NULL AND trim(member_tier, ' ') <> '' GROUP BY ALL
), steps AS (
    SELECT *, lag(to_tier) OVER (PARTITION BY user_id ORDER BY upload_date) AS from_tier FROM states
)
SELECT date_trunc('week', upload_date)::DATE AS week_start, from_tier, to_tier, count(*) AS moves,
       count(DISTINCT user_id) AS users
FROM steps WHERE from_tier <> to_tier GROUP BY ALL
