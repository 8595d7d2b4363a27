-- One row per run with its day, start, end and outcome.
SELECT job_name, run_id, min(event_time)::DATE AS run_date,
       min(event_time) FILTER (status = 'STARTED') AS started_at,
       min(event_time) FILTER (strength IS NOT NULL) AS ended_at,
       first(status ORDER BY event_time, strength) FILTER (strength IS NOT NULL) AS outcome
FROM (SELECT *, list_position(['FAILURE', 'CANCELED', 'SUCCESS'], status) AS strength FROM run_events)
GROUP BY job_name, run_id
