-- Distinct cleaned region and gender values with the number of rows carrying them.
-- {cleaned_lines}
SELECT 'region' AS "column", region AS value, CAST(count(*) AS BIGINT) AS n_rows FROM keyed GROUP BY region
UNION ALL
SELECT 'gender' AS "column", gender AS value, CAST(count(*) AS BIGINT) AS n_rows FROM keyed GROUP BY gender
