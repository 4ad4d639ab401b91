SELECT l.link, l.job_title, l.company_name, l.location, l.listing_date,
       CASE WHEN posting_id IS NULL THEN 'left_only' ELSE 'both' END AS match_state,
       posting_id, nullif(stored.link, '') AS stored_link
FROM listings l LEFT JOIN stored USING (key)
