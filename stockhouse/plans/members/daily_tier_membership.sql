WITH days AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-01-31', INTERVAL 1 DAY)) AS midnight),
versions AS (
    SELECT *, coalesce(nullif(lower(trim(member_tier, ' ')), ''), 'unknown') AS tier
    FROM dim_user_history WHERE user_id IS NOT NULL
), members AS (
    SELECT midnight, user_id, last(tier ORDER BY start_date, tier) AS tier
    FROM days JOIN versions ON start_date <= midnight AND end_date > midnight GROUP BY ALL
)
SELECT midnight::DATE AS snapshot_date, tier, count(*) AS users FROM members GROUP BY ALL
