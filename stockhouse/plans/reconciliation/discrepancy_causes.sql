-- uses: changes, resolved_fact, reconcile_latest_by_id
WITH counted AS (
    SELECT product_id, warehouse_id, max(last_stock_check) AS counted_at
    FROM stg_inventory WHERE stock_level IS NOT NULL GROUP BY ALL
), booked AS (
    SELECT product_id, warehouse_id, max(start_date) AS booked_at
    FROM resolved_fact WHERE is_current AND stock_level IS NOT NULL GROUP BY ALL
), causes AS (
    SELECT product_id, warehouse_id, stg_stock, brz_stock, fct_stock,
           CASE WHEN stg_stock IS NULL THEN 'missing' WHEN stg_stock = brz_stock THEN 'agrees'
                WHEN counted_at >= changed_at THEN 'conflicting' ELSE 'outdated' END AS count_cause,
           CASE WHEN fct_stock IS NULL THEN 'missing' WHEN fct_stock = brz_stock THEN 'agrees'
                WHEN booked_at >= changed_at THEN 'conflicting' ELSE 'outdated' END AS fact_cause
    FROM reconcile_latest_by_id
    JOIN changes USING (product_id, warehouse_id)
    LEFT JOIN counted USING (product_id, warehouse_id)
    LEFT JOIN booked USING (product_id, warehouse_id)
    WHERE next_change IS NULL AND status != 'MATCH'
)
SELECT *, count_cause = 'conflicting' OR fact_cause = 'conflicting' AS needs_review FROM causes
