-- Mean single age of the whole population per month.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
)
SELECT date, CAST(sum(population) AS BIGINT) AS population,
       CASE WHEN sum(population) <> 0 THEN CAST(sum(population * age) AS DOUBLE) / CAST(sum(population) AS DOUBLE) END AS mean_age
FROM long GROUP BY date
