-- Newest month's population per region.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
)
SELECT region, CAST(sum(population) AS BIGINT) AS total_population
FROM long WHERE date = (SELECT max(date) FROM published_population)
GROUP BY region
