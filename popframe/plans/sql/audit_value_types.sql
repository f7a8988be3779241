-- Kinds of values in the count cells of distinct data lines (totals included).
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160)
           || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)
           || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
           || chr(8239) || chr(8287) || chr(12288) AS chars
),
lines AS (
    SELECT DISTINCT source_id, file_name, line_no, line, landed_at FROM census_lines
),
parsed AS (
    SELECT source_id, file_name, line_no, landed_at,
           list_transform(
               regexp_extract_all(',' || regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r\z', ''),
                                  ',((?:"[^"]*"|[^,"]|")*)', 1),
               lambda f: replace(f, '"', '')) AS fields
    FROM lines
),
cells AS (
    SELECT p.*, len(fields) AS n,
           trim(fields[1], ws.chars) AS region_t,
           trim(fields[2], ws.chars) AS gender_t,
           trim(fields[3], ws.chars) AS third_t,
           line_no >= 2 AND len(fields) >= 3 AS is_data
    FROM parsed p, ws
),
per_file AS (
    SELECT source_id, file_name, max(landed_at) AS landed_at,
           coalesce(bool_or(line_no = 1 AND third_t = '總計'), false) AS has_total,
           CAST(count(*) FILTER (WHERE is_data) AS INTEGER) AS n_rows,
           CAST(count(DISTINCT region_t) FILTER (WHERE is_data) AS INTEGER) AS n_regions,
           arg_min(gender_t, line_no) FILTER (WHERE is_data) AS first_gender,
           arg_min(third_t, line_no) FILTER (WHERE is_data) AS first_third,
           arg_min(third_t, line_no) FILTER (WHERE is_data AND gender_t <> '計') AS detail_third
    FROM cells GROUP BY source_id, file_name
),
flags AS (
    SELECT *,
           coalesce(first_gender = '計' AND n_rows <> 2 * n_regions, false) AS subtotal
    FROM per_file
),
probe AS (
    SELECT *, replace(CASE WHEN subtotal THEN detail_third ELSE first_third END, ',', '') AS probe_text
    FROM flags
),
flagged AS (
    SELECT source_id, file_name, landed_at, has_total, n_rows, n_regions, subtotal,
           has_total AND coalesce(
               regexp_full_match(probe_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               AND TRY_CAST(probe_text AS DOUBLE) < 200000, false) AS shifted,
           CASE WHEN regexp_full_match(substr(file_name, 1, 5), '[0-9]{5}')
                     AND TRY_CAST(substr(file_name, 4, 2) AS INTEGER) BETWEEN 1 AND 12
                THEN last_day(make_date(TRY_CAST(substr(file_name, 1, 3) AS INTEGER) + 1911,
                                        TRY_CAST(substr(file_name, 4, 2) AS INTEGER), 1))
           END AS month
    FROM probe
),
kinds AS (
    SELECT replace(trim(cell, ws.chars), ',', '') AS t
    FROM (SELECT unnest(fields[3:]) AS cell FROM cells WHERE is_data), ws
)
SELECT kind, CAST(count(*) AS BIGINT) AS n_cells FROM (
    SELECT CASE WHEN t = '' THEN 'blank'
                WHEN t = '-' THEN 'dash'
                WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN 'integer'
                WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'decimal'
                ELSE 'text' END AS kind
    FROM kinds
) GROUP BY kind
