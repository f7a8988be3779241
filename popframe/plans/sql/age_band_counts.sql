-- Band sums (0-14, 15-64, 65-100) and total of every stored row.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
)
SELECT date, region, gender,
       CAST(sum(population) FILTER (WHERE age BETWEEN 0 AND 14) AS BIGINT) AS child,
       CAST(sum(population) FILTER (WHERE age BETWEEN 15 AND 64) AS BIGINT) AS adult,
       CAST(sum(population) FILTER (WHERE age BETWEEN 65 AND 100) AS BIGINT) AS elder,
       CAST(sum(population) AS BIGINT) AS "all"
FROM long GROUP BY date, region, gender
