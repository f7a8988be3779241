-- The region with the most stored rows (ties: smallest name): its rows of
-- the twelve-newest-months trend, oldest first.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
t AS (
    SELECT date, region, sum(population) AS monthly_total FROM long GROUP BY date, region
),
last12 AS (
    SELECT date, region, CAST(monthly_total AS BIGINT) AS monthly_total
    FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY date DESC) AS rn FROM t)
    WHERE rn <= 12
),
pick AS (
    SELECT region FROM published_population GROUP BY region
    ORDER BY count(*) DESC, region LIMIT 1
)
SELECT date, region, monthly_total,
       CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS ordinal
FROM last12 WHERE region = (SELECT region FROM pick)
