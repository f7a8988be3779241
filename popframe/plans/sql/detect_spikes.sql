-- Counts far above or below both neighbouring months of their (region,
-- gender, age) series among the resolved rows; k = 5, min_jump = 50.
-- {cleaned_lines},
series AS (
    SELECT date, region, gender, unnest(range(0, 101)) AS age, unnest(counts) AS v FROM resolved
),
nb AS (
    SELECT *, lag(v) OVER w AS p, lead(v) OVER w AS n
    FROM series WINDOW w AS (PARTITION BY region, gender, age ORDER BY date)
)
SELECT date, region, gender, CAST(age AS INTEGER) AS age, v AS value, p AS prev_value, n AS next_value,
       CAST(p + n AS DOUBLE) / 2 AS replacement
FROM nb
WHERE p IS NOT NULL AND n IS NOT NULL AND p > 0 AND n > 0
  AND (v > 5 * greatest(p, n) OR 5 * v < least(p, n))
  AND abs(2 * v - (p + n)) >= 100
