-- Newest month's elderly per hundred children per region.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
bands AS (
    SELECT region,
           sum(population) FILTER (WHERE age BETWEEN 0 AND 14) AS child,
           sum(population) FILTER (WHERE age BETWEEN 15 AND 64) AS adult,
           sum(population) FILTER (WHERE age BETWEEN 65 AND 100) AS elder,
           sum(population) AS total
    FROM long WHERE date = (SELECT max(date) FROM published_population)
    GROUP BY region
)
SELECT region, CAST(child AS BIGINT) AS child, CAST(elder AS BIGINT) AS elder,
       CASE WHEN child <> 0 THEN sign(elder) * sign(child) * CAST((2 * abs(elder) * 10000 + abs(child)) // (2 * abs(child)) AS DOUBLE) / 100 END AS aging_index
FROM bands
