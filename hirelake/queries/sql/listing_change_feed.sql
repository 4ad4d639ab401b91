WITH seen AS (
    SELECT DISTINCT search_name, run_id, key,
           dense_rank() OVER (PARTITION BY search_name ORDER BY started_at, run_id) AS n
    FROM timed_sightings
),
runs AS (SELECT DISTINCT search_name, run_id, n FROM seen),
changes AS (
    SELECT search_name, n, key,
           CASE WHEN EXISTS (SELECT 1 FROM seen e WHERE e.search_name = s.search_name AND e.key = s.key AND e.n < s.n)
                THEN 'returned' ELSE 'appeared' END AS change
    FROM (SELECT search_name, n, key FROM seen EXCEPT SELECT search_name, n + 1, key FROM seen) s
    UNION ALL
    SELECT *, 'gone' FROM (SELECT search_name, n + 1, key FROM seen EXCEPT SELECT search_name, n, key FROM seen)
)
SELECT c.search_name, this.run_id, prior.run_id AS previous_run_id,
       job_title, company_name, location, listing_date, change
FROM changes c
JOIN runs this ON this.search_name = c.search_name AND this.n = c.n
JOIN runs prior ON prior.search_name = c.search_name AND prior.n = c.n - 1
JOIN listings USING (key)
