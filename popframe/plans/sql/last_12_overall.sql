-- The twelve newest observed monthly totals of the whole table.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
)
SELECT date, CAST(sum(population) AS BIGINT) AS monthly_total
FROM long GROUP BY date ORDER BY date DESC LIMIT 12
