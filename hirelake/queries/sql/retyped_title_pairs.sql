-- DuckDB counts edits in bytes, so each pair is first rewritten with one byte per code point.
WITH pairs AS (
    SELECT a.company_name, a.location, a.listing_date, a.job_title AS title_a, b.job_title AS title_b,
           list_distinct(regexp_extract_all(title_a || title_b, '(?s).')) AS alphabet
    FROM listings a
    JOIN listings b ON a.company_name = b.company_name AND a.location IS NOT DISTINCT FROM b.location
                   AND a.listing_date IS NOT DISTINCT FROM b.listing_date AND a.job_title < b.job_title
),
alphabets AS (
    SELECT *, array_to_string(alphabet, '') AS wide,
           array_to_string([chr(n::INT) FOR n IN generate_series(1, len(alphabet))], '') AS narrow
    FROM pairs
)
SELECT company_name, location, listing_date, title_a, title_b,
       levenshtein(translate(title_a, wide, narrow), translate(title_b, wide, narrow))::INT AS edits
FROM alphabets
WHERE edits <= 2
