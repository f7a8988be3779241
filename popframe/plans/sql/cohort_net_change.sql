-- Net change of each birth cohort per region over twelve months.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
c AS (SELECT region, date, age, sum(population) AS n FROM long GROUP BY region, date, age),
e AS (SELECT DISTINCT region, date FROM published_population)
SELECT now.region, now.date, now.age,
       CAST(now.n AS BIGINT) AS count_now,
       CAST(CASE WHEN now.age = 100 THEN b99.n + b100.n ELSE b99.n END AS BIGINT) AS count_before,
       CAST(now.n - CASE WHEN now.age = 100 THEN b99.n + b100.n ELSE b99.n END AS BIGINT) AS net_change
FROM c now
JOIN c b99 ON b99.region = now.region AND b99.date = last_day(now.date - INTERVAL 12 MONTH) AND b99.age = now.age - 1
LEFT JOIN c b100 ON b100.region = now.region AND b100.date = b99.date AND b100.age = 100
WHERE now.age BETWEEN 1 AND 100
