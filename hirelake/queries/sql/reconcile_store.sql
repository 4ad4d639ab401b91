SELECT posting_id, nullif(s.link, '') AS link, min(posting_id) OVER (PARTITION BY s.key) AS first_posting_id,
       l.link AS listing_link,
       CASE WHEN posting_id <> first_posting_id THEN 'repeat'
            WHEN l.key IS NULL THEN 'orphan'
            WHEN nullif(s.link, '') IS DISTINCT FROM l.link THEN 'other_link'
            ELSE 'ok' END AS status
FROM stored s LEFT JOIN listings l ON s.key = l.key
