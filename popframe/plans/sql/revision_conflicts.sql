-- Delivered rows whose counts differ from the stored row of the same key
-- (ages stored as NULL are not compared).
-- {cleaned_lines},
stored AS (
    SELECT date, region, gender, CAST(substr(age_col, 5) AS INTEGER) AS age, CAST(v AS BIGINT) AS v
    FROM published_population UNPIVOT INCLUDE NULLS (v FOR age_col IN (COLUMNS('^age_[0-9]+$')))
),
cand_long AS (
    SELECT source_id, file_name, line_no, date, region, gender,
           unnest(range(0, 101)) AS age, unnest(counts) AS c
    FROM cands
)
SELECT l.source_id, l.file_name, l.line_no, l.date, l.region, l.gender,
       CAST(count(*) FILTER (WHERE s.v IS NOT NULL AND l.c <> s.v) AS INTEGER) AS n_diff_ages,
       CAST(coalesce(sum(abs(l.c - s.v)) FILTER (WHERE s.v IS NOT NULL AND l.c <> s.v), 0) AS BIGINT) AS abs_diff
FROM cand_long l
JOIN stored s ON s.date = l.date AND s.region = l.region AND s.gender = l.gender AND s.age = l.age
GROUP BY ALL
HAVING count(*) FILTER (WHERE s.v IS NOT NULL AND l.c <> s.v) > 0
