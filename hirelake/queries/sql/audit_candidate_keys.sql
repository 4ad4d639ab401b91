SELECT key_set, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_values,
       count(*) FILTER (n > 1) AS duplicated_values, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS duplicated_rows,
       duplicated_values > 0 AS has_duplicates
FROM (VALUES ('listing_key'), ('listing_key_and_link'), ('link')) AS names(key_set)
LEFT JOIN (
    SELECT 'listing_key' AS key_set, count(*) AS n
    FROM archived_postings GROUP BY job_title, company_name, location, listing_date
    UNION ALL
    SELECT 'listing_key_and_link', count(*)
    FROM archived_postings GROUP BY job_title, company_name, location, listing_date, link
    UNION ALL
    SELECT 'link', count(*) FROM archived_postings GROUP BY link
) USING (key_set)
GROUP BY key_set
