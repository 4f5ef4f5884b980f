-- Data lines split into fields (quoted spans whole), over-long lines dropped, short ones padded with nulls.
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
                     ELSE regexp_extract_all(trim(text, ' '), '(?:^| +)("[^"]*"|[^ ]*)', 1) END AS raw FROM d)
SELECT upload_id, line_no,
       list_resize(list_transform(raw, lambda x: regexp_replace(x, '^"(.*)"$', '\1')), n_columns) AS fields
FROM f WHERE text <> '' AND len(raw) <= n_columns
