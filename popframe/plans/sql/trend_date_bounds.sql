-- Oldest and newest date of the region trend rows.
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
)
SELECT min(date) AS oldest_date, max(date) AS latest_date FROM last12
