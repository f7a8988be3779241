-- Every distinct data line that yields no loadable row, with the first reason.
-- {cleaned_lines}
SELECT source_id, file_name, line_no, status AS reason, line FROM status WHERE status IN ('bad_month', 'bad_width')
UNION ALL
SELECT source_id, file_name, line_no, 'bad_key' AS reason, line FROM keyed WHERE bad_key
