-- Each region's total against its previous observed month.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
t AS (SELECT date, region, sum(population) AS monthly_total FROM long GROUP BY date, region),
l AS (
    SELECT date, region, monthly_total,
           lag(date) OVER (PARTITION BY region ORDER BY date) AS prev_date,
           lag(monthly_total) OVER (PARTITION BY region ORDER BY date) AS prev_total
    FROM t
)
SELECT date, region, CAST(monthly_total AS BIGINT) AS monthly_total, prev_date,
       CAST(prev_total AS BIGINT) AS prev_total,
       CAST(monthly_total - prev_total AS BIGINT) AS change,
       CASE WHEN prev_total <> 0 THEN sign(monthly_total - prev_total) * sign(prev_total)
            * CAST((2 * abs(monthly_total - prev_total) * 10000 + abs(prev_total)) // (2 * abs(prev_total)) AS DOUBLE) / 100 END AS pct_change
FROM l
