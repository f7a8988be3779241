-- Per month: regions, rows and regions lacking a 男 or a 女 row.
WITH r AS (
    SELECT date, region, count(*) AS n,
           bool_or(gender = '男') AS has_m, bool_or(gender = '女') AS has_f
    FROM published_population GROUP BY date, region
)
SELECT date, CAST(count(*) AS INTEGER) AS n_regions, CAST(sum(n) AS INTEGER) AS n_rows,
       CAST(count(*) FILTER (WHERE NOT (has_m AND has_f)) AS INTEGER) AS n_incomplete
FROM r GROUP BY date
