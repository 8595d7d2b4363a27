-- uses: scd2_users
SELECT * EXCLUDE (action) FROM scd2_users
