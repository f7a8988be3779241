-- Original lines (header included, exactly as stored) of every file with a
-- subtotal or shift repair.
-- {cleaned_lines}
SELECT l.source_id, l.file_name, l.line_no,
       CASE WHEN f.subtotal AND f.shifted THEN 'subtotal+shift' WHEN f.subtotal THEN 'subtotal' ELSE 'shift' END AS reason,
       l.line
FROM (SELECT DISTINCT source_id, file_name, line_no, line FROM census_lines) l
JOIN flagged f ON f.source_id = l.source_id AND f.file_name = l.file_name
WHERE f.subtotal OR f.shifted
