-- Newest month's band share of each region's population, 5 decimals, half up.
WITH long AS (
    SELECT date, region, gender,
           CAST(substr(age_col, 5) AS INTEGER) AS age,
           CAST(COALESCE(population, 0) AS BIGINT) AS population
    FROM published_population
    UNPIVOT INCLUDE NULLS (population FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
bands AS (
    SELECT region,
           sum(population) FILTER (WHERE age BETWEEN 0 AND 14) AS child,
           sum(population) FILTER (WHERE age BETWEEN 15 AND 64) AS adult,
           sum(population) FILTER (WHERE age BETWEEN 65 AND 100) AS elder,
           sum(population) AS total
    FROM long WHERE date = (SELECT max(date) FROM published_population)
    GROUP BY region
)
SELECT region,
       CASE WHEN total <> 0 THEN sign(child) * sign(total) * CAST((2 * abs(child) * 10000000 + abs(total)) // (2 * abs(total)) AS DOUBLE) / 100000 END AS child_rate,
       CASE WHEN total <> 0 THEN sign(adult) * sign(total) * CAST((2 * abs(adult) * 10000000 + abs(total)) // (2 * abs(total)) AS DOUBLE) / 100000 END AS adult_rate,
       CASE WHEN total <> 0 THEN sign(elder) * sign(total) * CAST((2 * abs(elder) * 10000000 + abs(total)) // (2 * abs(total)) AS DOUBLE) / 100000 END AS elder_rate
FROM bands
