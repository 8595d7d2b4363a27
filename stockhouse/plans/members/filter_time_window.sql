SELECT * FROM stg_userprofile WHERE upload_date > '2024-01-10' AND upload_date <= '2024-01-20'
