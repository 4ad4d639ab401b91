WITH RECURSIVE
pairs AS (SELECT DISTINCT company_name AS name, address FROM sightings WHERE company_name IS NOT NULL),
names AS (SELECT name, count(address) AS address_count FROM pairs GROUP BY name),
reach(name, other) AS (
    SELECT name, name FROM names
    UNION
    SELECT reach.name, b.name FROM reach JOIN pairs a ON a.name = reach.other JOIN pairs b ON a.address = b.address
)
SELECT own.name AS company_name, own.address_count,
       first(member.name ORDER BY member.address_count DESC, member.name) AS canonical_name, count(*) AS group_size
FROM reach JOIN names own ON own.name = reach.name JOIN names member ON member.name = reach.other
GROUP BY own.name, own.address_count
