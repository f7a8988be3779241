-- Every contentUrl link of every crawl, numbered in page order, as written.
WITH p AS (
    SELECT page_id, dataset_id, regexp_extract_all(html, '"contentUrl":"([^"]*)"', 1) AS links
    FROM portal_pages
)
SELECT page_id, dataset_id, CAST(pos AS INTEGER) AS pos, link
FROM (SELECT page_id, dataset_id, unnest(links) AS link, unnest(generate_series(1, len(links))) AS pos FROM p)
