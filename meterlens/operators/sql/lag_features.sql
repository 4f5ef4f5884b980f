-- Lags of 1 to 168 readings and two differences, counted in rows.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT reading_id, meter_id, lag(energy_kwh, 1) OVER w AS lag_1, lag(energy_kwh, 2) OVER w AS lag_2,
       lag(energy_kwh, 3) OVER w AS lag_3, lag(energy_kwh, 6) OVER w AS lag_6, lag(energy_kwh, 12) OVER w AS lag_12,
       lag(energy_kwh, 24) OVER w AS lag_24, lag(energy_kwh, 48) OVER w AS lag_48, lag(energy_kwh, 168) OVER w AS lag_168,
       lag(energy_kwh, 1) OVER w - lag(energy_kwh, 2) OVER w AS diff_1,
       lag(energy_kwh, 1) OVER w - lag(energy_kwh, 25) OVER w AS diff_24
FROM v WINDOW w AS (PARTITION BY meter_id ORDER BY ts, seq, reading_id)
