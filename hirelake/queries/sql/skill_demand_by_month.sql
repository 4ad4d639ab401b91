WITH dated AS (
    SELECT posting_id, company_name,
           date_trunc('month', try_cast(left(listing_date, 10) AS DATE))::DATE AS month_start,
           count(*) OVER (PARTITION BY month_start) AS total
    FROM archived_postings
    WHERE regexp_matches(listing_date, '^\d{4}-\d\d-\d\d') AND listing_date NOT LIKE '0000%'
      AND month_start IS NOT NULL
),
counts AS (
    SELECT month_start, skill, count(*) AS posting_count, count(DISTINCT nullif(company_name, '')) AS company_count,
           count(*) / max(total) AS share
    FROM dated JOIN posting_skills USING (posting_id)
    GROUP BY ALL
)
SELECT c.*, CASE WHEN c.month_start - INTERVAL 1 MONTH IN (SELECT month_start FROM dated)
                 THEN coalesce(p.share, 0) END AS previous_share
FROM counts c LEFT JOIN counts p ON p.skill = c.skill AND p.month_start + INTERVAL 1 MONTH = c.month_start
