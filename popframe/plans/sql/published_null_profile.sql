-- Rows and NULL values per age column.
SELECT age_col AS "column", CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE population IS NULL) AS BIGINT) AS n_null
FROM published_population
UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
GROUP BY age_col
