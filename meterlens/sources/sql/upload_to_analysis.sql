-- Canonical readings in which a meter's newest upload with rows takes the place of its deliveries.
WITH delivered AS (SELECT * FROM readings),
found AS (SELECT * FROM ({{upload_ingest}})),
newest AS (SELECT arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id FROM uploads
           WHERE upload_id IN (SELECT upload_id FROM found) GROUP BY meter_id),
cells AS (SELECT f.*, b.fields, h.header_names AS names
          FROM found f JOIN newest USING (upload_id) JOIN ({{bad_line_filter}}) b USING (upload_id, line_no)
          JOIN ({{delimiter_detection}}) h USING (upload_id)),
texts AS (SELECT *, list_transform(['temperature_c', 'humidity_pct', 'ac_kwh', 'lighting_kwh', 'kitchen_kwh', 'fan_kwh',
                                    'entertainment_kwh', 'other_kwh'],
                                   lambda c: nullif(try_cast(trim(fields[list_position(names, c)]) AS DOUBLE), 'NaN'::DOUBLE)) AS v FROM cells),
readings AS (SELECT reading_id, meter_id, seq, ts, energy_kwh, temperature_c, humidity_pct, ac_kwh, lighting_kwh, kitchen_kwh,
                    fan_kwh, entertainment_kwh, other_kwh
             FROM delivered WHERE meter_id NOT IN (SELECT meter_id FROM found)
             UNION ALL
             SELECT -(upload_id * 100000000 + line_no), meter_id, line_no, ts, energy_kwh, v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8]
             FROM texts)
SELECT CASE WHEN reading_id < 0 THEN 'upload' ELSE 'delivered' END AS source,
       CASE WHEN reading_id < 0 THEN -reading_id // 100000000 ELSE reading_id END AS source_id, * EXCLUDE (reading_id)
FROM ({{load_readings}})
