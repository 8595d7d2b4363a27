-- uses: join_all_versions, agg_min_cdc_stock, resolved_fact
SELECT product_name, warehouse_name, staged.stock_level AS stg_stock, logged.stock_level AS brz_stock,
       fact.stock_level AS fct_stock
FROM join_all_versions staged
FULL JOIN agg_min_cdc_stock logged USING (product_name, warehouse_name)
FULL JOIN (SELECT * FROM resolved_fact WHERE is_current) fact USING (product_name, warehouse_name)
