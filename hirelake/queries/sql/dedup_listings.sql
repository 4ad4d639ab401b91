SELECT link, job_title, company_name, location, listing_date, run_id, page_no, pos
FROM listings
