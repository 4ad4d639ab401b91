SELECT pos, link, job_title, company_name, location, listing_date
FROM listings
