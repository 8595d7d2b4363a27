SELECT run_id, job_name, event_time, error_message, left(run_id, 8) AS short_run_id,
       left(error_message, 500) AS error_text, coalesce(length(error_message) > 500, false) AS truncated,
       format(E'Job {} failed in run {}\n{}{}', job_name, short_run_id,
              coalesce(error_text, '(no error message was recorded)'),
              CASE WHEN truncated THEN ' [cut short, see the run log]' ELSE '' END) AS message
FROM run_events WHERE status = 'FAILURE'
