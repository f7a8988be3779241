-- Crawls whose newest link differs from the previous crawl of the same page.
WITH p AS (
    SELECT url, page_id, fetched_at,
           replace(regexp_extract_all(html, '"contentUrl":"([^"]*)"', 1)[-1], '\/', '/') AS newest_link
    FROM portal_pages
),
l AS (
    SELECT *, lag(newest_link) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS previous_link
    FROM p WHERE newest_link IS NOT NULL
)
SELECT url, page_id, fetched_at, previous_link, newest_link
FROM l WHERE previous_link IS NOT NULL AND previous_link <> newest_link
