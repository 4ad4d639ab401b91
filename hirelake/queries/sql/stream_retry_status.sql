SELECT * FROM retry_states
