-- uses: filter_discrepancies
SELECT *, row_number() OVER (ORDER BY product_name, warehouse_name, stg_stock, brz_stock, fct_stock)::INT AS position
FROM filter_discrepancies QUALIFY position <= 10
