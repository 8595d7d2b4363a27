-- uses: filter_discrepancies
SELECT *, format(E'📦 {} ({})\n   STG: {} | BRZ: {} | FCT: {}\n   Status: {}',
                 coalesce(nullif(product_name, ''), 'Unknown'), coalesce(nullif(warehouse_name, ''), 'Unknown'),
                 coalesce(stg_stock::TEXT, 'NULL'), coalesce(brz_stock::TEXT, 'NULL'),
                 coalesce(fct_stock::TEXT, 'NULL'), status_flag) AS detail
FROM filter_discrepancies
