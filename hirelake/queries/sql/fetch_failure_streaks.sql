WITH failed AS (
    SELECT *, count(*) FILTER (succeeded) OVER (PARTITION BY run_id ORDER BY started_at DESC, attempt_id DESC)
                  AS successes_after
    FROM tries
    QUALIFY NOT succeeded
)
SELECT run_id, first(attempt_id ORDER BY started_at, attempt_id) AS first_attempt_id,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at,
       count(*) AS failures, count(DISTINCT link) AS link_count,
       first(error ORDER BY error_count DESC, error) AS top_error, successes_after > 0 AS recovered
FROM (SELECT *, count(error) OVER (PARTITION BY run_id, successes_after, error) AS error_count FROM failed)
GROUP BY run_id, successes_after
HAVING count(*) >= 3
