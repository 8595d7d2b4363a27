-- uses: full_join_three_way
SELECT *, CASE WHEN stg_stock IS NULL OR brz_stock IS NULL OR fct_stock IS NULL THEN '⚠️ MISSING_DATA'
               WHEN stg_stock = brz_stock AND brz_stock = fct_stock THEN '✅ MATCH'
               ELSE '❌ MISMATCH' END AS status_flag
FROM full_join_three_way
