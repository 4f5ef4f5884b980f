-- Current version per meter and time with the number of versions.
WITH c AS (SELECT DISTINCT meter_id, ts, reading_id, received_at, seq, energy_kwh FROM readings WHERE ts IS NOT NULL)
SELECT meter_id, ts, arg_max({'r': reading_id, 'a': received_at, 'e': energy_kwh}, (received_at, seq, reading_id)).r AS reading_id,
       max(received_at) AS received_at,
       arg_max({'r': reading_id, 'a': received_at, 'e': energy_kwh}, (received_at, seq, reading_id)).e AS energy_kwh,
       CAST(count(DISTINCT reading_id) AS INTEGER) AS versions
FROM c GROUP BY meter_id, ts
