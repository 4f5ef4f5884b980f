-- Mean reading per meter and hour of day.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT meter_id, CAST(hour(ts) AS INTEGER) AS hour, avg(energy_kwh) AS avg_kwh FROM v GROUP BY ALL
