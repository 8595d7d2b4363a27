-- uses: format_discrepancy, agg_reconcile_counts
WITH shown AS (
    SELECT row_number() OVER (ORDER BY product_name, warehouse_name, stg_stock, brz_stock, fct_stock)::INT AS position,
           detail, (SELECT total_count FROM agg_reconcile_counts) AS total_count,
           (SELECT match_count FROM agg_reconcile_counts) AS match_count, count(*) OVER () AS error_count
    FROM format_discrepancy QUALIFY position <= 10
)
SELECT *, greatest(error_count - 10, 0) AS overflow_count,
       concat_ws(E'\n\n',
                 format(E'Stock reconciliation\nChecked: {}\nMatching: {}\nFailing: {}',
                        total_count, match_count, error_count),
                 (SELECT string_agg(detail, E'\n\n' ORDER BY position) FROM shown),
                 CASE WHEN error_count > 10 THEN format('Not shown: {} more', error_count - 10) END) AS message
FROM shown
