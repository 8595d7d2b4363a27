SELECT coalesce(nullif(trim(regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g'), ' '), ''),
                '(none)') AS signature,
       count(DISTINCT run_id) AS runs, count(DISTINCT job_name) AS jobs,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM run_events WHERE status = 'FAILURE' GROUP BY signature
