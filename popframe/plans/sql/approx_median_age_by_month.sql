-- Median age of the whole population per month (exact weighted median).
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
c AS (SELECT date, age, sum(population) AS n FROM long GROUP BY date, age),
cum AS (
    SELECT date, age, sum(n) OVER (PARTITION BY date ORDER BY age) AS running,
           sum(n) OVER (PARTITION BY date) AS total
    FROM c
)
SELECT date, CAST(max(total) AS BIGINT) AS population,
       CASE WHEN max(total) > 0 THEN CAST(min(age) FILTER (WHERE 2 * running >= total) AS INTEGER) END AS approx_median_age
FROM cum GROUP BY date
