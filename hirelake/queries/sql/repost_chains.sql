WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY job_title, company_name, location ORDER BY day) AS gap
    FROM (SELECT DISTINCT job_title, company_name, location, day FROM sightings)
    WHERE job_title IS NOT NULL AND company_name IS NOT NULL AND day IS NOT NULL
),
chains AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY job_title, company_name, location ORDER BY day) AS chain
    FROM gaps
)
SELECT job_title, company_name, location, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count,
       (max(gap) FILTER (gap <= 30))::INT AS longest_gap
FROM chains
GROUP BY job_title, company_name, location, chain
HAVING count(*) > 1
