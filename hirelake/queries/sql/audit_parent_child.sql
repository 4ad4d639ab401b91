SELECT posting_id, problem, (SELECT count(*) FROM archived_lists c WHERE c.posting_id = found.posting_id) AS child_rows
FROM (
    SELECT posting_id, 'no_parent' AS problem FROM archived_lists ANTI JOIN archived_postings USING (posting_id)
    UNION
    SELECT posting_id, 'no_child' FROM archived_postings ANTI JOIN archived_lists USING (posting_id)
    UNION
    SELECT posting_id, 'link_differs' FROM archived_postings p JOIN archived_lists c USING (posting_id)
    WHERE p.link <> c.link
    UNION
    SELECT posting_id, 'text_differs' FROM archived_postings JOIN archived_lists USING (posting_id)
    WHERE NOT contains(raw_text, parsed_lists)
    UNION
    SELECT posting_id, 'link_shared' FROM archived_postings QUALIFY count(*) OVER (PARTITION BY link) > 1
) found
