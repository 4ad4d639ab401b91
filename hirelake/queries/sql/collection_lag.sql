SELECT l.link, job_title, company_name, location, listing_date, run.started_at AS first_seen_at,
       min(tries.started_at) AS fetched_at,
       date_diff('microsecond', run.started_at, min(tries.started_at)) / 6e7 AS lag_minutes
FROM listings l
LEFT JOIN crawl_runs run USING (run_id)
LEFT JOIN tries ON tries.link = l.link AND succeeded AND tries.started_at >= run.started_at
GROUP BY l.link, job_title, company_name, location, listing_date, run.started_at
