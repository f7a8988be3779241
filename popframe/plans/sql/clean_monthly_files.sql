-- Every landed file repaired and normalised into long rows (one per kept data
-- line and age 0 to 100); parsing and flags as in file_repair_flags.
-- {cleaned_lines}
SELECT source_id, file_name, line_no, date, region, gender,
       CAST(unnest(range(0, 101)) AS INTEGER) AS age, unnest(counts) AS population
FROM keyed
