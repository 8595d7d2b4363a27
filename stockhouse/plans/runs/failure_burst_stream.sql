WITH failures AS (
    SELECT job_name, run_id, min(event_time) AS failed_at FROM run_events WHERE status = 'FAILURE' GROUP BY ALL
), paused AS (
    SELECT *, failed_at > lag(failed_at) OVER (PARTITION BY job_name ORDER BY failed_at) + INTERVAL 30 MINUTE AS opens
    FROM failures
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_name ORDER BY failed_at) AS burst FROM paused
)
SELECT job_name, min(failed_at) AS first_failed_at, max(failed_at) AS last_failed_at, count(*) AS failed_runs
FROM numbered GROUP BY job_name, burst
