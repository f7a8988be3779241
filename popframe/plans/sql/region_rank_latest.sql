-- The ten most populous regions of the newest month.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
t AS (
    SELECT region, sum(population) AS total_population
    FROM long WHERE date = (SELECT max(date) FROM published_population)
    GROUP BY region
),
r AS (
    SELECT CAST(row_number() OVER (ORDER BY total_population DESC, region) AS INTEGER) AS rank,
           region, CAST(total_population AS BIGINT) AS total_population
    FROM t
)
SELECT * FROM r WHERE rank <= 10
