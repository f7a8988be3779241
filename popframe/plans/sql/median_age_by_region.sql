-- Newest month's median single age per region: the smallest age whose
-- cumulative count reaches half the total.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
c AS (
    SELECT region, age, sum(population) AS n
    FROM long WHERE date = (SELECT max(date) FROM published_population)
    GROUP BY region, age
),
cum AS (
    SELECT region, age, sum(n) OVER (PARTITION BY region ORDER BY age) AS running,
           sum(n) OVER (PARTITION BY region) AS total
    FROM c
)
SELECT region, CAST(max(total) AS BIGINT) AS total_population,
       CASE WHEN max(total) > 0 THEN CAST(min(age) FILTER (WHERE 2 * running >= total) AS INTEGER) END AS median_age
FROM cum GROUP BY region
