-- uses: format_failure
SELECT run_id, job_name, event_time AS failed_at, short_run_id, error_text, truncated, message FROM format_failure
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time, job_name, error_message) = 1
