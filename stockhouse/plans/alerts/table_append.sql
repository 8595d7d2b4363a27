-- uses: stamp_load_time
SELECT * FROM alert_history UNION ALL SELECT * FROM stamp_load_time
