-- Newest month's rows of the region with the most stored rows (ties: smallest name).
WITH pick AS (
    SELECT region FROM published_population GROUP BY region
    ORDER BY count(*) DESC, region LIMIT 1
)
SELECT * FROM published_population
WHERE date = (SELECT max(date) FROM published_population)
  AND region = (SELECT region FROM pick)
