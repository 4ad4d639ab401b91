SELECT 'postings_list.csv' AS dataset, 'csv' AS file_format, count(*) AS row_count,
       count(DISTINCT link) AS link_count
FROM listings
UNION ALL
SELECT 'postings.parquet', 'parquet', count(*), count(DISTINCT nullif(link, '')) FROM raw_postings
UNION ALL
SELECT 'parsed_postings.parquet', 'parquet', count(*), count(DISTINCT nullif(link, '')) FROM archived_postings
UNION ALL
SELECT 'posting_bullet_lists.parquet', 'parquet', count(*), count(DISTINCT nullif(link, '')) FROM archived_lists
