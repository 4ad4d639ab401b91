SELECT row_number() OVER (ORDER BY coalesce(attempts, 0), min({run_id: run_id, page_no: page_no, pos: pos}))
           AS queue_pos,
       link, count(*) AS listing_count, coalesce(attempts, 0) AS attempts, last_started_at
FROM pending LEFT JOIN retry_states USING (link)
WHERE link IS NOT NULL AND coalesce(status, 'due') = 'due' AND link NOT IN (SELECT url FROM latest_captures)
GROUP BY link, retry_states.attempts, last_started_at
