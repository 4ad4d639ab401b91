WITH series AS (
    SELECT *, count(*) FILTER (succeeded) OVER (PARTITION BY run_id, link ORDER BY started_at, attempt_id)
                  - succeeded::INT AS series_no
    FROM tries
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, link, series_no ORDER BY started_at, attempt_id) AS try_no
    FROM series
),
totals AS (
    SELECT try_no, count(*) AS attempts, count(*) FILTER (succeeded) AS successes,
           sum(coalesce(duration_ms, 0))::BIGINT AS total_ms
    FROM numbered
    GROUP BY try_no
)
SELECT try_no::INT AS try_no, attempts, successes, successes / attempts AS success_rate,
       sum(successes) OVER (ORDER BY try_no) / nullif(sum(successes) OVER (), 0) AS cumulative_share, total_ms
FROM totals
