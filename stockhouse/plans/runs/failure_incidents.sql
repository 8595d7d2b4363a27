-- uses: job_runs
WITH ordered AS (
    SELECT *, count(*) FILTER (outcome = 'SUCCESS') OVER in_order AS successes, lead(ended_at) OVER in_order AS next_end
    FROM job_runs WHERE outcome IN ('SUCCESS', 'FAILURE')
    WINDOW in_order AS (PARTITION BY job_name ORDER BY ended_at, run_id)
), incidents AS (
    SELECT job_name, first(run_id ORDER BY ended_at, run_id) AS first_run_id, min(ended_at) AS started_at,
           count(*) AS failed_runs, last(next_end ORDER BY ended_at, run_id) AS recovered_at
    FROM ordered WHERE outcome = 'FAILURE' GROUP BY job_name, successes
)
SELECT *, (epoch_us(recovered_at) - epoch_us(started_at)) // 1000000 AS outage_seconds FROM incidents
