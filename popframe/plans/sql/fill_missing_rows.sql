-- Stored rows, plus a zero row flagged imputed for every published month from
-- a region's first to its last that lacks a 男 or a 女 row.
WITH spans AS (
    SELECT region, min(date) AS first, max(date) AS last FROM published_population GROUP BY region
),
months AS (SELECT DISTINCT date FROM published_population),
grid AS (
    SELECT d.date, d.region, g.gender
    FROM (SELECT m.date, s.region FROM months m JOIN spans s ON m.date BETWEEN s.first AND s.last) d
    JOIN (VALUES ('男'), ('女')) g(gender) ON true
),
missing AS (
    SELECT grid.* FROM grid
    WHERE NOT EXISTS (SELECT 1 FROM published_population p
                      WHERE p.date = grid.date AND p.region = grid.region AND p.gender = grid.gender)
),
template AS (SELECT * FROM published_population LIMIT 1)
SELECT *, false AS imputed FROM published_population
UNION ALL
SELECT m.date, m.region, m.gender, COALESCE(COLUMNS(t.* EXCLUDE (date, region, gender)), 0) * 0, true AS imputed
FROM missing m JOIN template t ON true
