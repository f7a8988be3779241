-- Links of each page's latest crawl whose file has not landed under the
-- page's dataset yet.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
        FROM portal_pages
    ) WHERE rn = 1
),
links AS (
    SELECT url, page_id, dataset_id, CAST(pos AS INTEGER) AS pos, replace(raw, '\/', '/') AS link
    FROM (
        SELECT url, page_id, dataset_id, unnest(l) AS raw, unnest(generate_series(1, len(l))) AS pos
        FROM (SELECT url, page_id, dataset_id, regexp_extract_all(html, '"contentUrl":"([^"]*)"', 1) AS l FROM latest)
    )
),
ok AS (
    SELECT url AS link, CASE WHEN regexp_matches(content_disposition, 'filename\*=UTF-8''''(.*)$')
                 THEN url_decode(replace(regexp_extract(content_disposition, 'filename\*=UTF-8''''(.*)$', 1), '+', '%2B')) END AS file_name
    FROM download_log WHERE status = 200
),
landed AS (
    SELECT DISTINCT ok.link, c.source_id
    FROM ok JOIN (SELECT DISTINCT source_id, file_name FROM census_lines) c ON c.file_name = ok.file_name
)
SELECT links.url, links.page_id, links.dataset_id, links.pos, links.link,
       EXISTS (SELECT 1 FROM ok WHERE ok.link = links.link) AS has_success
FROM links
WHERE NOT EXISTS (SELECT 1 FROM landed WHERE landed.link = links.link AND landed.source_id = links.dataset_id)
