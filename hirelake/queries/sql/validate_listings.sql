SELECT DISTINCT run_id, page_no, pos, link, job_title, company_name, location, listing_date,
       CASE WHEN day IS NOT NULL AND regexp_full_match(listing_date, '.{10}([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN listing_date::TIMESTAMP END AS listed_at,
       CASE WHEN link IS NULL THEN 'no_link'
            WHEN listing_date IS NOT NULL AND listed_at IS NULL THEN 'bad_date' END AS error
FROM sightings
