-- The next 168 hours per meter with calendar fields and expected weather.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
s AS (SELECT meter_id, max(ts) + to_hours(k) AS ts, CAST(k AS INTEGER) AS step FROM v, range(1, 169) r(k) GROUP BY meter_id, k),
c AS (SELECT *, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week, CAST(month(ts) AS INTEGER) AS month,
             CAST(dayofyear(ts) AS INTEGER) AS day_of_year, CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
             round_even(round((15 + 15 * sin(2 * pi() * (dayofyear(ts) - 80) / 365.0) + 3 * sin(2 * pi() * (hour(ts) - 6) / 24.0)), 10) * 10, 0) / 10 + 0.0
             AS temperature_c FROM s)
SELECT meter_id, step, ts, hour, day_of_week, month, day_of_year, is_weekend, temperature_c,
       round_even(round(least(greatest(60 - temperature_c / 2, 20), 95), 10) * 10, 0) / 10 + 0.0 AS humidity_pct,
       temperature_c * hour AS temp_x_hour, temperature_c * is_weekend AS temp_x_weekend
FROM c
