-- Separator and lower-cased column names of each upload's header line.
WITH h AS (SELECT upload_id, starts_with(line, chr(65279)) AS has_bom,
             regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS header
      FROM upload_lines WHERE line_no = 1),
s AS (SELECT *, CASE WHEN len(string_split(header, ',')) > 1 THEN ','
                     WHEN len(string_split(header, ';')) > 1 THEN ';'
                     WHEN len(string_split(header, chr(9))) > 1 THEN chr(9)
                     WHEN len(regexp_split_to_array(trim(header, ' '), ' +')) > 1 THEN 'space' ELSE ',' END AS separator
      FROM h),
n AS (SELECT *, list_transform(CASE WHEN separator = 'space' THEN regexp_split_to_array(trim(header, ' '), ' +')
                                    ELSE string_split(header, separator) END, lambda x: lower(trim(x))) AS header_names FROM s)
SELECT upload_id, separator, CAST(len(header_names) AS INTEGER) AS n_columns, header_names FROM n
