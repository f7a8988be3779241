-- Links without any successful response: attempts and the last status.
WITH g AS (
    SELECT url, count(*) AS n_attempts, max(requested_at) AS last_requested_at,
           count(*) FILTER (WHERE status = 200) AS n_ok
    FROM download_log GROUP BY url
)
SELECT g.url, CAST(g.n_attempts AS INTEGER) AS n_attempts,
       (SELECT max(d.status) FROM download_log d WHERE d.url = g.url AND d.requested_at = g.last_requested_at) AS last_status,
       g.last_requested_at
FROM g WHERE n_ok = 0
