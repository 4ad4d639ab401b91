SELECT week_start,
       CASE grouping(country, region, city) WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country'
            ELSE 'all' END AS level,
       country, region, city, count(*) AS listing_count, count(DISTINCT company_name) AS company_count
FROM (
    SELECT company_name, date_trunc('week', day)::DATE AS week_start, string_split(location, ',') AS pieces,
           nullif(trim(pieces[-1], ' '), '') AS country, nullif(trim(pieces[-2], ' '), '') AS region,
           nullif(trim(pieces[-3], ' '), '') AS city
    FROM listings
    WHERE day IS NOT NULL
)
GROUP BY week_start, ROLLUP (country, region, city)
