-- Daily energy, reporting meters and readings per region.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT m.region, CAST(v.ts AS DATE) AS date, sum(energy_kwh) AS kwh, count(DISTINCT v.meter_id) AS meters_reporting,
       count(*) AS readings
FROM v LEFT JOIN meters m ON v.meter_id = m.meter_id GROUP BY ALL
