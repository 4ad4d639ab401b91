SELECT url, first_captured_at, captured_at, sha256(html) AS html_sha256
FROM latest_captures
