-- Keys delivered by at least two files, with the number of distinct count vectors.
-- {cleaned_lines}
SELECT date, region, gender,
       CAST(count(DISTINCT (source_id, file_name)) AS INTEGER) AS n_files,
       CAST(count(DISTINCT counts) AS INTEGER) AS n_versions,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM cands GROUP BY date, region, gender
HAVING count(DISTINCT (source_id, file_name)) >= 2
