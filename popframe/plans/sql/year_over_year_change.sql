-- Each region's total against the same month one year earlier.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
t AS (SELECT date, region, sum(population) AS monthly_total FROM long GROUP BY date, region)
SELECT a.date, a.region, CAST(a.monthly_total AS BIGINT) AS monthly_total,
       CAST(b.monthly_total AS BIGINT) AS prev_total,
       CAST(a.monthly_total - b.monthly_total AS BIGINT) AS change,
       CASE WHEN b.monthly_total <> 0 THEN sign(a.monthly_total - b.monthly_total) * sign(b.monthly_total)
            * CAST((2 * abs(a.monthly_total - b.monthly_total) * 10000 + abs(b.monthly_total)) // (2 * abs(b.monthly_total)) AS DOUBLE) / 100 END AS pct_change
FROM t a JOIN t b
  ON b.region = a.region AND b.date = last_day(a.date - INTERVAL 12 MONTH)
