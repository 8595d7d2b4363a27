-- uses: join_update_expire, anti_join_loaded
SELECT * FROM join_update_expire UNION ALL SELECT *, 'inserted' FROM anti_join_loaded
