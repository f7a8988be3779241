-- Newest month's male and female population per age over all regions.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
)
SELECT age,
       CAST(COALESCE(sum(population) FILTER (WHERE gender = '男'), 0) AS BIGINT) AS male,
       CAST(COALESCE(sum(population) FILTER (WHERE gender = '女'), 0) AS BIGINT) AS female,
       CAST(COALESCE(sum(population) FILTER (WHERE gender = '男'), 0)
            - COALESCE(sum(population) FILTER (WHERE gender = '女'), 0) AS BIGINT) AS gap
FROM long WHERE date = (SELECT max(date) FROM published_population)
GROUP BY age
