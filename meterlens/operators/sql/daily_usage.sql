-- Total energy per meter and calendar day present.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS kwh FROM v GROUP BY ALL
