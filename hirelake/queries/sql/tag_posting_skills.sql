SELECT posting_id, skill, term_count, coalesce(listed, false) AS in_list
FROM posting_skills
LEFT JOIN (
    SELECT DISTINCT posting_id, skill, true AS listed
    FROM archived_lists
    JOIN terms ON CASE WHEN contains(lower(parsed_lists), term) THEN regexp_matches(lower(parsed_lists), pattern) END
) USING (posting_id, skill)
