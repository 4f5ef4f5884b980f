-- Per meter, date and hour: sum, count, largest and smallest reading.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT meter_id, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, sum(energy_kwh) AS kwh,
       count(*) AS readings, max(energy_kwh) AS max_kwh, min(energy_kwh) AS min_kwh
FROM v GROUP BY ALL
