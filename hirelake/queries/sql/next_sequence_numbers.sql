SELECT store, folder, file_count, highest_number, coalesce(highest_number, 0) + 1 AS next_number,
       printf(pattern, next_number) AS next_name
FROM (
    SELECT 'listing_files' AS store, regexp_replace(file_path, '/?[^/]*$', '') AS folder, count(*) AS file_count,
           max(try_cast(regexp_extract(regexp_extract(file_path, '[^/]*$'), '\d+') AS BIGINT)) AS highest_number,
           'postings_list%d.csv' AS pattern
    FROM listing_files
    GROUP BY folder
    UNION ALL
    SELECT 'raw_postings', '', count(*), max(posting_id), 'posting%d.pkl' FROM raw_postings
)
