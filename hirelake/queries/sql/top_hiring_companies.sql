WITH counts AS (
    SELECT date_trunc('month', day)::DATE AS month_start, company_name, count(*) AS listing_count
    FROM listings
    WHERE day IS NOT NULL AND company_name IS NOT NULL
    GROUP BY ALL
)
SELECT c.month_start,
       (row_number() OVER (PARTITION BY c.month_start ORDER BY c.listing_count DESC, c.company_name))::INT AS rank_no,
       c.company_name, c.listing_count,
       c.listing_count / sum(c.listing_count) OVER (PARTITION BY c.month_start) AS share,
       coalesce(p.listing_count, 0) AS previous_count
FROM counts c
LEFT JOIN counts p ON p.company_name = c.company_name AND p.month_start + INTERVAL 1 MONTH = c.month_start
QUALIFY rank_no <= 10
