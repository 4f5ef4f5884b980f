-- Hourly energy of readings arriving at most 48 hours after their hour ends.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT meter_id, date_trunc('hour', ts) AS hour_start, sum(energy_kwh) AS kwh, count(*) AS readings
FROM v WHERE received_at <= date_trunc('hour', ts) + INTERVAL 49 HOUR GROUP BY ALL
