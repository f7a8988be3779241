-- One row per stored row and age whose count is not NULL.
SELECT date, region, gender, CAST(substr(age_col, 5) AS INTEGER) AS age,
       CAST(population AS BIGINT) AS population
FROM published_population
UNPIVOT (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
