-- uses: project_non_null_key
SELECT DISTINCT * FROM project_non_null_key
