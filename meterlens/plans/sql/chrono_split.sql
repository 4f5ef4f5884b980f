-- Train, validation and test by position per meter.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
p AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, seq, reading_id) - 1 AS pos,
             count(*) OVER (PARTITION BY meter_id) AS n FROM v)
SELECT reading_id, meter_id, pos AS position,
       CASE WHEN pos < floor(n * CAST(0.8 AS DOUBLE)) THEN 'train' WHEN pos < floor(n * CAST(0.9 AS DOUBLE)) THEN 'validation' ELSE 'test' END AS split
FROM p
