SELECT (row_number() OVER (ORDER BY count(DISTINCT posting_id) DESC, line))::INT AS rank_no, line,
       count(DISTINCT posting_id) AS posting_count,
       count(DISTINCT posting_id) / (SELECT count(DISTINCT posting_id) FROM archived_lists) AS share
FROM (
    SELECT posting_id, lower(trim(regexp_replace(piece, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ')) AS line
    FROM (SELECT posting_id, unnest(string_split(parsed_lists, chr(10))) AS piece FROM archived_lists)
)
WHERE line <> ''
GROUP BY line
QUALIFY rank_no <= 100
