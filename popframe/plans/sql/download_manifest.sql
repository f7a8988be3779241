-- Each crawl's newest (last) link, unescaped, and the file name announced by
-- that link's latest successful response (ties: least name).
WITH ok AS (
    SELECT url, requested_at,
           CASE WHEN regexp_matches(content_disposition, 'filename\*=UTF-8''''(.*)$')
                 THEN url_decode(replace(regexp_extract(content_disposition, 'filename\*=UTF-8''''(.*)$', 1), '+', '%2B')) END AS name
    FROM download_log WHERE status = 200
),
mx AS (SELECT url, max(requested_at) AS t FROM ok GROUP BY url),
best AS (
    SELECT ok.url, min(ok.name) AS file_name
    FROM ok JOIN mx ON ok.url = mx.url AND ok.requested_at = mx.t GROUP BY ok.url
),
p AS (
    SELECT page_id, dataset_id, fetched_at,
           replace(regexp_extract_all(html, '"contentUrl":"([^"]*)"', 1)[-1], '\/', '/') AS newest_link
    FROM portal_pages
)
SELECT p.page_id, p.dataset_id, p.fetched_at, p.newest_link, best.file_name
FROM p LEFT JOIN best ON best.url = p.newest_link
