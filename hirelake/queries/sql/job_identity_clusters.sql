WITH RECURSIVE
pairs AS (SELECT DISTINCT key, address FROM sightings),
reach(key, other) AS (
    SELECT key, key FROM listings
    UNION
    SELECT reach.key, b.key FROM reach JOIN pairs a ON a.key = reach.other JOIN pairs b ON a.address = b.address
),
clusters AS (
    SELECT reach.key, min({run_id: run_id, page_no: page_no, pos: pos}) AS root,
           count(DISTINCT other) AS key_count, count(DISTINCT address) AS address_count
    FROM reach JOIN sightings ON sightings.key = reach.other
    GROUP BY reach.key
)
SELECT job_title, company_name, location, listing_date, root.run_id AS root_run_id,
       root.page_no AS root_page_no, root.pos AS root_pos, key_count, address_count
FROM listings JOIN clusters USING (key)
