SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS attempts, count(*) FILTER (ok) AS successes,
       count(*) FILTER (NOT ok) AS failures, count(*) FILTER (ok IS NULL) AS unknowns,
       (failures + unknowns) / attempts AS failure_rate, avg(duration_ms) AS mean_ms
FROM tries
GROUP BY hour_start
