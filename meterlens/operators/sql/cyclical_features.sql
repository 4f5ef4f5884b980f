-- Sine and cosine of hour, month and weekday.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
SELECT reading_id, meter_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(month(ts) AS INTEGER) AS month,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       sin(hour(ts) * (2 * pi() / 24)) AS hour_sin, cos(hour(ts) * (2 * pi() / 24)) AS hour_cos,
       sin(month(ts) * (2 * pi() / 12)) AS month_sin, cos(month(ts) * (2 * pi() / 12)) AS month_cos,
       sin((isodow(ts) - 1) * (2 * pi() / 7)) AS dow_sin, cos((isodow(ts) - 1) * (2 * pi() / 7)) AS dow_cos
FROM v
