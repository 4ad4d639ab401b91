SELECT attempt_id, run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY started_at, attempt_id) - 1 AS done_count,
       count(*) OVER (PARTITION BY run_id) AS total_count,
       date_diff('microsecond', min(started_at) OVER (PARTITION BY run_id), started_at) / 6e7 AS elapsed_minutes,
       elapsed_minutes / nullif(done_count, 0) AS mean_minutes,
       (total_count - done_count) * mean_minutes AS remaining_minutes
FROM tries
