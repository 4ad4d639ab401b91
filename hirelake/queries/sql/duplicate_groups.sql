SELECT row_number() OVER (ORDER BY job_title, company_name, posting_id) AS sort_pos, *
FROM (
    SELECT posting_id, link, job_title, company_name, location, listing_date,
           count(*) OVER by_key AS group_size, count(DISTINCT link) OVER by_key AS link_count
    FROM archived_postings
    WINDOW by_key AS (PARTITION BY job_title, company_name, location, listing_date)
)
WHERE group_size > 1
