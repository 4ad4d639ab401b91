SELECT address, link, job_title, company_name, location, listing_date, run_id, page_no, pos,
       count(DISTINCT link) OVER (PARTITION BY address) AS link_count,
       count(DISTINCT key) OVER (PARTITION BY address) AS key_count
FROM sightings
WHERE address IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY address ORDER BY run_id, page_no, pos) = 1
