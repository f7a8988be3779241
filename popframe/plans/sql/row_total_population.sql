-- Total of every stored row, NULL counts as 0.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
)
SELECT date, region, gender, CAST(sum(population) AS BIGINT) AS total_population
FROM long GROUP BY date, region, gender
