-- Population of each life-stage band per month.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
)
SELECT date,
       CASE WHEN age <= 14 THEN '幼年期' WHEN age <= 64 THEN '青壯年期' ELSE '老年期' END AS age_group,
       CAST(sum(population) AS BIGINT) AS population
FROM long GROUP BY 1, 2
