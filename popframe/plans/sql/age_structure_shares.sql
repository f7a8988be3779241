-- Each region's 5-decimal band rate as a share of the sum of all regions'
-- rates of that band, rounded half up to 2 decimals, in display order.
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
),
rates AS (
    SELECT region, age_group, position,
           CASE WHEN total <> 0 THEN sign(band) * sign(total) * ((2 * abs(band) * 10000000 + abs(total)) // (2 * abs(total))) END AS rate
    FROM bands,
    LATERAL (VALUES ('幼年期', 1, child), ('青壯年期', 2, adult), ('老年期', 3, elder)) v(age_group, position, band)
),
shares AS (
    SELECT region, age_group, position, rate, sum(rate) OVER (PARTITION BY age_group) AS rate_sum
    FROM rates
),
pct AS (
    SELECT age_group, region, position,
           CASE WHEN rate_sum <> 0 THEN sign(rate) * sign(rate_sum) * CAST((2 * abs(rate) * 100 * 100 + abs(rate_sum)) // (2 * abs(rate_sum)) AS DOUBLE) / 100 END AS percentage
    FROM shares
)
SELECT age_group, region, percentage,
       CAST(row_number() OVER (ORDER BY position, percentage DESC NULLS LAST, region) AS INTEGER) AS ordinal
FROM pct
