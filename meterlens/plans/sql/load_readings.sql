-- Canonical readings: calendar fields, imputed weather, completed appliance split.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
c AS (SELECT *, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
             CAST(month(ts) AS INTEGER) AS month, CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
             coalesce(temperature_c, round_even(round((15 + 15 * sin(2 * pi() * (dayofyear(ts) - 80) / 365.0)
                                               + 3 * sin(2 * pi() * (hour(ts) - 6) / 24.0)), 10) * 10, 0) / 10 + 0.0) AS t
      FROM v),
w AS (SELECT *, coalesce(humidity_pct, round_even(round(least(greatest(60 - t / 2, 20), 95), 10) * 10, 0) / 10 + 0.0) AS hmd,
             ac_kwh IS NULL OR lighting_kwh IS NULL OR kitchen_kwh IS NULL OR fan_kwh IS NULL
             OR entertainment_kwh IS NULL OR other_kwh IS NULL AS miss FROM c),
f AS (SELECT *, coalesce(ac_kwh, greatest(0, energy_kwh * 0.40)) AS a1, coalesce(lighting_kwh, greatest(0, energy_kwh * 0.15)) AS a2,
             coalesce(kitchen_kwh, greatest(0, energy_kwh * 0.20)) AS a3, coalesce(fan_kwh, greatest(0, energy_kwh * 0.10)) AS a4,
             coalesce(entertainment_kwh, greatest(0, energy_kwh * 0.10)) AS a5, coalesce(other_kwh, greatest(0, energy_kwh * 0.05)) AS a6
      FROM w),
g AS (SELECT *, CASE WHEN a1 + a2 + a3 + a4 + a5 + a6 = 0 THEN 1.0 ELSE energy_kwh / (a1 + a2 + a3 + a4 + a5 + a6) END AS k FROM f)
SELECT reading_id, meter_id, seq, ts, energy_kwh, hour, day_of_week, month, is_weekend, t AS temperature_c, hmd AS humidity_pct,
       CASE WHEN miss THEN a1 * k ELSE ac_kwh END AS ac_kwh, CASE WHEN miss THEN a2 * k ELSE lighting_kwh END AS lighting_kwh,
       CASE WHEN miss THEN a3 * k ELSE kitchen_kwh END AS kitchen_kwh, CASE WHEN miss THEN a4 * k ELSE fan_kwh END AS fan_kwh,
       CASE WHEN miss THEN a5 * k ELSE entertainment_kwh END AS entertainment_kwh,
       CASE WHEN miss THEN a6 * k ELSE other_kwh END AS other_kwh
FROM g
