SELECT (SELECT posting_id FROM highest) + row_number() OVER (ORDER BY run_id, page_no, pos) AS posting_id,
       'posting' || ((SELECT posting_id FROM highest) + row_number() OVER (ORDER BY run_id, page_no, pos))
           || '.pkl' AS file_name,
       link, job_title, company_name, location, listing_date, run_id, page_no, pos
FROM pending
