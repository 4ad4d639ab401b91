SELECT location, open_day, count(*) AS open_count, count(*) FILTER (open_day = first_seen_at::DATE) AS opened_count,
       count(*) FILTER (open_day = last_seen_at::DATE) AS last_seen_count
FROM (SELECT *, unnest(generate_series(first_seen_at::DATE, last_seen_at::DATE, INTERVAL 1 DAY))::DATE AS open_day
      FROM lifetimes)
GROUP BY ALL
