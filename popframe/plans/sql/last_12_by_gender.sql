-- Each gender's twelve newest observed monthly totals.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
t AS (SELECT date, gender, sum(population) AS monthly_total FROM long GROUP BY date, gender)
SELECT date, gender, CAST(monthly_total AS BIGINT) AS monthly_total
FROM (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY date DESC) AS rn FROM t)
WHERE rn <= 12
