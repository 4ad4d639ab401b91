SELECT link, job_title, company_name, location, listing_date, captured_at, html AS posting_html
FROM listings JOIN latest_captures ON link = url
