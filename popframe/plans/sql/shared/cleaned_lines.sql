-- Cleaned data lines of all landed files, up to one delivery a key; reports continue from here.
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
    SELECT source_id, file_name, line_no, landed_at, line,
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
header AS (
    SELECT source_id, file_name, max(n) FILTER (WHERE line_no = 1) AS hw FROM cells GROUP BY source_id, file_name
),
status AS (
    SELECT c.source_id, c.file_name, c.line_no, c.line, c.fields, c.n, c.gender_t,
           f.landed_at, f.month AS date, f.has_total, f.shifted, f.subtotal, coalesce(h.hw, 0) AS hw,
           CASE WHEN f.month IS NULL THEN 'bad_month'
                WHEN c.n < 3 OR NOT (c.n = coalesce(h.hw, 0) OR (f.shifted AND c.n = coalesce(h.hw, 0) - 1)) THEN 'bad_width'
                WHEN f.subtotal AND c.gender_t = '計' THEN 'dropped'
                ELSE 'ok' END AS status
    FROM cells c
    JOIN flagged f ON f.source_id = c.source_id AND f.file_name = c.file_name
    JOIN header h ON h.source_id = c.source_id AND h.file_name = c.file_name
    WHERE c.line_no >= 2
),
repaired AS (
    SELECT s.*,
           CASE WHEN shifted
                THEN list_resize(['0'] || list_transform(fields[3:], lambda x: CASE WHEN contains(x, '-') THEN '0' ELSE x END),
                                 greatest(hw - 2, 0))
                ELSE fields[3:] END AS cells1
    FROM status s WHERE status = 'ok'
),
clean AS (
    SELECT r.source_id, r.file_name, r.line_no, r.line, r.landed_at, r.date,
           regexp_replace(trim(r.fields[1], ws.chars), '[市鎮鄉]$', '區') AS region,
           CASE trim(r.fields[2], ws.chars) WHEN '1' THEN '男' WHEN '2' THEN '女'
                ELSE trim(r.fields[2], ws.chars) END AS gender,
           list_transform(range(0, 101), lambda a:
               coalesce(CASE WHEN regexp_full_match(replace(trim((CASE WHEN r.has_total THEN r.cells1[2:] ELSE r.cells1 END)[a + 1], ws.chars), ',', ''), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                             THEN TRY_CAST(trunc(TRY_CAST(replace(trim((CASE WHEN r.has_total THEN r.cells1[2:] ELSE r.cells1 END)[a + 1], ws.chars), ',', '') AS DECIMAL(38,18))) AS BIGINT)
                        END, 0)) AS counts
    FROM repaired r, ws
),
keyed AS (
    SELECT *, coalesce(length(region), 0) = 0 OR length(region) > 20
              OR coalesce(length(gender), 0) = 0 OR length(gender) > 5 AS bad_key
    FROM clean
),
cands AS (SELECT * FROM keyed WHERE NOT bad_key),
resolved AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY date, region, gender ORDER BY landed_at, file_name, line_no) AS rn
        FROM cands
    ) WHERE rn = 1
)
