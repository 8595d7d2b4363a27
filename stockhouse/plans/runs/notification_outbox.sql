SELECT run_id AS message_id, 'ops-desk' AS recipient,
       first(coalesce(error_message, '') ORDER BY event_time, coalesce(error_message, '')) AS body,
       json_object('to', 'ops-desk', 'messages', [json_object('type', 'text', 'text', body)])::TEXT AS payload
FROM run_events WHERE status = 'FAILURE' GROUP BY run_id
