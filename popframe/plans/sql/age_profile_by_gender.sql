-- Newest month's per-age sums per gender (NULL counts as 0), wide.
SELECT gender, CAST(sum(COALESCE(COLUMNS('^age_[0-9]+$'), 0)) AS BIGINT) AS "\0"
FROM published_population
WHERE date = (SELECT max(date) FROM published_population)
GROUP BY gender
