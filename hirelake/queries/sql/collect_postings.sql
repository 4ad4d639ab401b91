SELECT posting_id, nullif(link, '') AS link, nullif(job_title, '') AS job_title,
       nullif(company_name, '') AS company_name, nullif(location, '') AS location,
       nullif(listing_date, '') AS listing_date, sha256(posting_html) AS html_sha256, false AS is_new
FROM raw_postings
UNION ALL
SELECT (SELECT posting_id FROM highest) + row_number() OVER (ORDER BY run_id, page_no, pos),
       link, job_title, company_name, location, listing_date, sha256(html), true
FROM pending JOIN latest_captures ON link = url
