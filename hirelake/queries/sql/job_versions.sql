WITH per_run AS (
    SELECT * FROM sightings
    WHERE address IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY address, run_id ORDER BY page_no, pos) = 1
),
islands AS (
    SELECT address, job_title, company_name, location, listing_date,
           min(run_id) AS first_run_id, max(run_id) AS last_run_id
    FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY run_id)
                    - row_number() OVER (PARTITION BY address, key ORDER BY run_id) AS island
          FROM per_run)
    GROUP BY address, job_title, company_name, location, listing_date, island
)
SELECT address, (row_number() OVER in_order)::INT AS version_no, job_title, company_name, location, listing_date,
       first_run_id, last_run_id, lead(first_run_id) OVER in_order AS next_run_id
FROM islands
WINDOW in_order AS (PARTITION BY address ORDER BY first_run_id)
