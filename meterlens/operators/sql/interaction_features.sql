-- Temperature (20 when missing) times hour and times the weekend flag.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT reading_id, meter_id, coalesce(temperature_c, 20.0) * hour(ts) AS temp_x_hour,
       coalesce(temperature_c, 20.0) * CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS temp_x_weekend
FROM v
