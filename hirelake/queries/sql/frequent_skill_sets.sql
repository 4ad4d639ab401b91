WITH RECURSIVE
members AS (
    SELECT posting_id, skill, count(*) OVER (PARTITION BY skill) / (SELECT count(*) FROM archived_postings) AS alone
    FROM posting_skills
),
subsets(posting_id, names, by_chance) AS (
    SELECT posting_id, [skill], alone FROM members
    UNION ALL
    SELECT posting_id, list_append(names, skill), by_chance * alone
    FROM subsets JOIN members USING (posting_id)
    WHERE skill > names[-1] AND len(names) < 4
)
SELECT array_to_string(names, ' | ') AS skills, len(names)::INT AS set_size, count(*) AS posting_count,
       count(*) / (SELECT count(*) FROM archived_postings) AS support,
       count(*) / (SELECT count(*) FROM archived_postings) / max(by_chance) AS lift
FROM subsets
WHERE len(names) > 1
GROUP BY names
HAVING count(*) >= 3 AND 100 * count(*) >= (SELECT count(*) FROM archived_postings)
