-- uses: job_runs
SELECT job_name, run_date, count(*) AS runs, count(*) FILTER (outcome = 'SUCCESS') AS succeeded,
       count(*) FILTER (outcome = 'FAILURE') AS failed, count(*) FILTER (outcome = 'CANCELED') AS canceled,
       count(*) FILTER (outcome IS NULL) AS unfinished, median(took) FILTER (took >= 0) AS median_seconds,
       max(took) FILTER (took >= 0) AS max_seconds
FROM (SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS took FROM job_runs) GROUP BY ALL
