-- uses: failure_alert_stream
SELECT run_id,
       json_object('to', 'ops-desk', 'messages', [json_object('type', 'text', 'text', message)])::TEXT AS payload
FROM failure_alert_stream
