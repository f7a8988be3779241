-- Newest month's males per hundred females per region.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
s AS (
    SELECT region,
           COALESCE(sum(population) FILTER (WHERE gender = '男'), 0) AS male,
           COALESCE(sum(population) FILTER (WHERE gender = '女'), 0) AS female
    FROM long WHERE date = (SELECT max(date) FROM published_population)
    GROUP BY region
)
SELECT region, CAST(male AS BIGINT) AS male, CAST(female AS BIGINT) AS female,
       CASE WHEN female <> 0 THEN sign(male) * sign(female) * CAST((2 * abs(male) * 10000 + abs(female)) // (2 * abs(female)) AS DOUBLE) / 100 END AS sex_ratio
FROM s
