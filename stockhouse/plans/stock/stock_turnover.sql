-- uses: changes
WITH held AS (
    SELECT *, greatest(level, 0) AS on_shelf,
           greatest(epoch_us(least(next_change, TIMESTAMP '2024-02-01'))
                    - epoch_us(greatest(changed_at, TIMESTAMP '2024-01-01')), 0)::HUGEINT AS micros
    FROM changes WHERE changed_at < '2024-02-01'
)
SELECT product_id, warehouse_id, sum(on_shelf * micros) / sum(micros) AS average_level,
       sum(sign(on_shelf) * micros) / sum(micros) AS in_stock_share,
       coalesce(sum(greatest(previous_level - on_shelf, 0)) FILTER (changed_at >= '2024-01-01'), 0)::BIGINT
           AS units_out,
       units_out / nullif(average_level, 0) AS turnover
FROM held GROUP BY product_id, warehouse_id
