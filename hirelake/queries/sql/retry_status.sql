SELECT *, CASE WHEN status IN ('due', 'waiting') THEN last_started_at + INTERVAL 300 SECOND END AS next_try_at
FROM retry_states
