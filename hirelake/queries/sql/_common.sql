-- Definitions that the other statements share.
WITH RECURSIVE
sightings AS (
    SELECT nullif(link, '') AS link, nullif(job_title, '') AS job_title,
           nullif(company_name, '') AS company_name, nullif(location, '') AS location,
           nullif(listing_date, '') AS listing_date, run_id, page_no, pos,
           to_json([nullif(job_title, ''), nullif(company_name, ''), nullif(location, ''),
                    nullif(listing_date, '')])::VARCHAR AS key,
           nullif(regexp_extract(link, '^[^?#]*'), '') AS address,
           CASE WHEN regexp_matches(listing_date, '^\d{4}-\d\d-\d\d') AND listing_date NOT LIKE '0000%'
                THEN try_cast(left(listing_date, 10) AS DATE) END AS day
    FROM listing_runs
),
listings AS (
    SELECT * FROM sightings QUALIFY row_number() OVER (PARTITION BY key ORDER BY run_id, page_no, pos) = 1
),
timed_sightings AS (SELECT * FROM sightings JOIN crawl_runs USING (run_id)),
lifetimes AS (
    SELECT job_title, company_name, location, listing_date,
           min(started_at) AS first_seen_at, max(started_at) AS last_seen_at,
           (max(started_at)::DATE - min(started_at)::DATE)::INT AS days_listed,
           count(DISTINCT run_id) AS run_count, count(DISTINCT search_name) AS search_count,
           bool_or(age = 1) AS still_listed
    FROM (SELECT *, rank() OVER (PARTITION BY search_name ORDER BY started_at DESC, run_id DESC) AS age
          FROM timed_sightings)
    GROUP BY ALL
),
stored AS (
    SELECT *, to_json([nullif(job_title, ''), nullif(company_name, ''), nullif(location, ''),
                       nullif(listing_date, '')])::VARCHAR AS key
    FROM raw_postings
),
highest AS (SELECT coalesce(max(posting_id), 0) AS posting_id FROM raw_postings),
pending AS (SELECT * FROM listings WHERE key NOT IN (SELECT key FROM stored)),
latest_captures AS (
    SELECT *, min(captured_at) OVER (PARTITION BY url) AS first_captured_at
    FROM detail_pages
    WHERE html <> ''
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY captured_at DESC, html DESC) = 1
),
tries AS (SELECT DISTINCT *, coalesce(ok, false) AS succeeded FROM fetch_attempts),
retry_states AS (
    SELECT link, count(*) AS attempts, count(*) FILTER (NOT succeeded) AS failures,
           max(started_at) AS last_started_at,
           CASE WHEN bool_or(succeeded) THEN 'done'
                WHEN count(*) > 10 THEN 'exhausted'
                WHEN max(started_at) + INTERVAL 300 SECOND <= (SELECT max(started_at) FROM tries) THEN 'due'
                ELSE 'waiting' END AS status
    FROM tries
    GROUP BY link
),
terms AS (
    SELECT DISTINCT lower(term) AS term, skill,
           '(^|[^\p{L}\p{Nd}])' || regexp_escape(lower(term)) || '([^\p{L}\p{Nd}]|$)' AS pattern
    FROM skill_terms
    WHERE term <> '' AND skill <> ''
),
posting_skills AS (
    SELECT posting_id, skill, count(*)::INT AS term_count
    FROM archived_postings
    JOIN terms ON CASE WHEN contains(lower(raw_text), term) THEN regexp_matches(lower(raw_text), pattern) END
    GROUP BY ALL
),
pay AS (
    SELECT posting_id, least(a, b) AS pay_low, greatest(a, b) AS pay_high, found.period,
           (a + b) / 2 / CASE found.period WHEN 'year' THEN 12 ELSE 1 END AS monthly_mid
    FROM (
        SELECT posting_id,
               regexp_extract(raw_text, '(?:^|\D)(\d{1,9}|\d{1,3}(?:[, \x{a0}]\d{3}){1,2}) ?[-–] ?'
                   || '(\d{1,9}|\d{1,3}(?:[, \x{a0}]\d{3}){1,2}) (?:EUR|€) per (month|year)',
                   ['a', 'b', 'period']) AS found,
               try_cast(regexp_replace(found['a'], '\D', '', 'g') AS BIGINT) AS a,
               try_cast(regexp_replace(found['b'], '\D', '', 'g') AS BIGINT) AS b
        FROM archived_postings
    )
    WHERE found.period <> ''
)
