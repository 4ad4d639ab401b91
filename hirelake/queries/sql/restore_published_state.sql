SELECT l.link, l.job_title, l.company_name, l.location, l.listing_date, count(posting_id) AS stored_count,
       min(posting_id) AS posting_id, sha256(arg_min(posting_html, posting_id)) AS html_sha256
FROM listings l LEFT JOIN stored USING (key)
GROUP BY ALL
