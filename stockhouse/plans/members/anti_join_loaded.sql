-- uses: validity_interval
SELECT * FROM validity_interval ANTI JOIN dim_user_history USING (user_id, start_date)
