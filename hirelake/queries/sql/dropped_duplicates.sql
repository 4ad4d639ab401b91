SELECT row_number() OVER (ORDER BY link, job_title, company_name, location, listing_date, run_id, page_no, pos)
           AS sort_pos, *
FROM (
    SELECT link, job_title, company_name, location, listing_date, run_id, page_no, pos,
           first_value(link) OVER by_key AS kept_link, first_value(run_id) OVER by_key AS kept_run_id
    FROM sightings
    WINDOW by_key AS (PARTITION BY key ORDER BY run_id, page_no, pos)
    QUALIFY row_number() OVER by_key > 1
)
