-- Ten regions with the largest percent growth over their twelve newest months.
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
g AS (
    SELECT region, count(*) AS n, min(date) AS oldest_date, max(date) AS newest_date,
           arg_min(monthly_total, date) AS oldest_total, arg_max(monthly_total, date) AS newest_total
    FROM last12 GROUP BY region
),
p AS (
    SELECT region, oldest_date, newest_date,
           sign(newest_total - oldest_total) * sign(oldest_total)
           * CAST((2 * abs(CAST(newest_total AS HUGEINT) - oldest_total) * 10000 + abs(oldest_total)) // (2 * abs(oldest_total)) AS DOUBLE) / 100 AS growth_pct
    FROM g WHERE n >= 2 AND oldest_total <> 0
)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC, region) AS INTEGER) AS rank,
           region, oldest_date, newest_date, growth_pct
    FROM p
) WHERE rank <= 10
