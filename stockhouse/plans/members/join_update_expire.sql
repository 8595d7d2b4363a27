-- uses: agg_first_upload
SELECT * EXCLUDE (first_upload, closes) REPLACE (
           strftime(CASE WHEN closes THEN first_upload ELSE end_date END, '%Y-%m-%d %H:%M:%S.%f') AS end_date,
           is_current AND NOT closes AS is_current),
       CASE WHEN closes THEN 'closed' ELSE 'kept' END AS action
FROM (SELECT *, (is_current AND start_date < first_upload) IS TRUE AS closes
      FROM dim_user_history LEFT JOIN agg_first_upload USING (user_id))
