WITH counts AS (
    SELECT run_id, count(DISTINCT (page_no, pos)) AS card_count, count(DISTINCT key) AS key_count,
           count(DISTINCT key) FILTER (run_id = first_run_id) AS new_count
    FROM (SELECT *, min(run_id) OVER (PARTITION BY key) AS first_run_id FROM sightings)
    GROUP BY run_id
)
SELECT run_id, search_name, started_at, card_count, key_count, new_count, new_count / key_count AS new_share,
       (sum(new_count) OVER (ORDER BY run_id))::BIGINT AS history_size
FROM counts LEFT JOIN crawl_runs USING (run_id)
