-- Exponentially weighted means of the previous readings (spans 12 and 24), by recursion over each meter's series.
WITH RECURSIVE v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
p AS (SELECT meter_id, reading_id, energy_kwh AS e,
             row_number() OVER (PARTITION BY meter_id ORDER BY ts, seq, reading_id) - 1 AS i FROM v),
r(meter_id, i, reading_id, e, ewm_12, ewm_24) AS (
  SELECT meter_id, i, reading_id, e, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE) FROM p WHERE i = 0
  UNION ALL
  SELECT p.meter_id, p.i, p.reading_id, p.e,
         CASE WHEN p.i = 1 THEN r.e ELSE (1 - 2 / 13.0) * r.ewm_12 + (2 / 13.0) * r.e END,
         CASE WHEN p.i = 1 THEN r.e ELSE (1 - 2 / 25.0) * r.ewm_24 + (2 / 25.0) * r.e END
  FROM r JOIN p ON p.meter_id = r.meter_id AND p.i = r.i + 1)
SELECT reading_id, meter_id, ewm_12, ewm_24 FROM r
