SELECT posting_id, link, job_title, company_name, location, listing_date,
       strlen(posting_html) AS html_bytes, sha256(posting_html) AS html_sha256
FROM raw_postings
