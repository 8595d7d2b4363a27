-- uses: job_runs
SELECT job_name, run_id, started_at, started_at + INTERVAL 10 MINUTE AS deadline FROM job_runs r
WHERE deadline < (SELECT max(event_time) FROM run_events)
  AND NOT EXISTS (FROM run_events e
                  WHERE e.job_name = r.job_name AND e.run_id = r.run_id AND status IN ('SUCCESS', 'FAILURE', 'CANCELED')
                    AND event_time BETWEEN started_at AND started_at + INTERVAL 10 MINUTE)
