-- uses: changes
WITH daily AS (
    SELECT product_id, changed_at::DATE AS movement_date, count(*) AS changes,
           sum(greatest(coalesce(level - previous_level, 0), 0))::BIGINT AS units_in,
           sum(outflow)::BIGINT AS units_out
    FROM changes GROUP BY ALL
)
SELECT *, sum(units_out) OVER (PARTITION BY product_id ORDER BY movement_date
                               RANGE INTERVAL 6 DAY PRECEDING)::BIGINT AS units_out_7d
FROM daily
