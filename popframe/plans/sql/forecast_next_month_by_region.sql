-- Least-squares line through each region's twelve newest monthly totals,
-- projected one month past its newest date.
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
pts AS (
    SELECT region, date, CAST(year(date) * 12 + month(date) - 24133 AS DOUBLE) AS x,
           CAST(monthly_total AS DOUBLE) AS y
    FROM last12
)
SELECT region, CAST(count(*) AS INTEGER) AS n_points, regr_slope(y, x) AS slope,
       last_day(max(date) + INTERVAL 1 MONTH) AS forecast_date,
       regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1) AS forecast
FROM pts GROUP BY region HAVING count(*) >= 3
