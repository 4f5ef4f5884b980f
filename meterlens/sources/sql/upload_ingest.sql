-- Canonical timestamped energy rows of every upload, from its header's layout.
WITH h AS (SELECT upload_id, starts_with(line, chr(65279)) AS has_bom,
             regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS header
      FROM upload_lines WHERE line_no = 1),
s AS (SELECT *, CASE WHEN len(string_split(header, ',')) > 1 THEN ','
                     WHEN len(string_split(header, ';')) > 1 THEN ';'
                     WHEN len(string_split(header, chr(9))) > 1 THEN chr(9)
                     WHEN len(regexp_split_to_array(trim(header, ' '), ' +')) > 1 THEN 'space' ELSE ',' END AS separator
      FROM h),
n AS (SELECT *, list_transform(CASE WHEN separator = 'space' THEN regexp_split_to_array(trim(header, ' '), ' +')
                                    ELSE string_split(header, separator) END, lambda x: lower(trim(x))) AS header_names FROM s),
d AS (SELECT l.upload_id, l.line_no, regexp_replace(l.line, '\r$', '') AS text, n.separator, len(n.header_names) AS n_columns
      FROM upload_lines l JOIN n USING (upload_id) WHERE l.line_no > 1),
f AS (SELECT *, CASE WHEN text = '' THEN []::VARCHAR[]
                     WHEN separator = ',' THEN regexp_extract_all(text, '(?:^|,)("[^"]*"|[^,]*)', 1)
                     WHEN separator = ';' THEN regexp_extract_all(text, '(?:^|;)("[^"]*"|[^;]*)', 1)
                     WHEN separator = chr(9) THEN regexp_extract_all(text, '(?:^|\t)("[^"]*"|[^\t]*)', 1)
                     ELSE regexp_extract_all(trim(text, ' '), '(?:^| +)("[^"]*"|[^ ]*)', 1) END AS raw FROM d),
k AS (SELECT f.upload_id, f.line_no, n.header_names AS names,
             list_resize(list_transform(raw, lambda x: regexp_replace(x, '^"(.*)"$', '\1')), n_columns) AS fields
      FROM f JOIN n USING (upload_id) WHERE text <> '' AND len(raw) <= n_columns),
lay AS (SELECT upload_id,
               coalesce(list_position(header_names, 'datetime'), list_position(header_names, 'date_time'),
                        list_position(header_names, 'timestamp'), 0) AS time_idx,
               coalesce(list_position(header_names, 'date'), 0) AS date_idx,
               coalesce(list_position(header_names, 'time'), 0) AS clock_idx,
               coalesce(list_position(header_names, 'energy_kwh'),
                        list_position(list_transform(header_names, lambda x: contains(x, 'energy')), true),
                        list_position(list_transform(header_names, lambda x: contains(x, 'kwh')), true),
                        list_position(list_transform(header_names, lambda x: contains(x, 'consumption')), true),
                        list_position(list_transform(header_names, lambda x: contains(x, 'usage')), true),
                        list_position(list_transform(header_names, lambda x: contains(x, 'power')), true), 0) AS measure_idx,
               list_contains(header_names, 'global_active_power') AS day_first
        FROM n),
c AS (SELECT upload_id, names, fields, unnest(range(1, len(names) + 1)) AS i FROM k),
u1 AS (SELECT upload_id, min(i) AS first_number FROM c
       WHERE names[i] NOT IN ('datetime', 'date_time', 'timestamp', 'date', 'time', 'hour', 'day_of_week', 'month', 'is_weekend')
         AND try_cast(trim(fields[i]) AS DOUBLE) IS NOT NULL AND NOT isnan(try_cast(trim(fields[i]) AS DOUBLE)) GROUP BY ALL),
t AS (SELECT k.upload_id, k.line_no, lay.day_first, lay.time_idx = 0 AND lay.date_idx = 0 AS no_time,
             CASE WHEN lay.time_idx > 0 THEN trim(fields[lay.time_idx])
                  WHEN lay.date_idx > 0 AND lay.clock_idx > 0 THEN concat_ws(' ', trim(fields[lay.date_idx]), trim(fields[lay.clock_idx]))
                  WHEN lay.date_idx > 0 THEN trim(fields[lay.date_idx]) END AS tt,
             CASE WHEN lay.measure_idx > 0 THEN fields[lay.measure_idx] ELSE fields[first_number] END AS mv,
             row_number() OVER (PARTITION BY k.upload_id ORDER BY k.line_no) - 1 AS kk
      FROM k JOIN lay USING (upload_id) LEFT JOIN u1 USING (upload_id)),
p AS (SELECT upload_id, line_no,
             CASE WHEN no_time THEN TIMESTAMP '2025-01-01 00:00:00' + to_hours(kk)
                  ELSE coalesce(try_strptime(tt, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M', '%Y-%m-%d']),
                                CASE WHEN day_first THEN try_strptime(tt, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y'])
                                     ELSE try_strptime(tt, ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y']) END) END AS ts,
             CASE WHEN lower(trim(mv)) IN ('?', 'nan', 'n/a', 'na', 'null', 'none', '') THEN NULL ELSE nullif(try_cast(trim(mv) AS DOUBLE), 'NaN'::DOUBLE) END AS energy_kwh
      FROM t)
SELECT p.upload_id, u.meter_id, p.line_no, p.ts, p.energy_kwh
FROM p JOIN uploads u USING (upload_id) WHERE p.ts IS NOT NULL AND p.energy_kwh IS NOT NULL
