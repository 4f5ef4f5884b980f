-- z-scores with training-row mean and population std, pooled over meters.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
p AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts, seq, reading_id) - 1 AS pos,
             count(*) OVER (PARTITION BY meter_id) AS n FROM v),
st AS (SELECT avg(energy_kwh) FILTER (WHERE pos < floor(n * CAST(0.8 AS DOUBLE))) AS me,
              stddev_pop(energy_kwh) FILTER (WHERE pos < floor(n * CAST(0.8 AS DOUBLE))) AS se,
              avg(temperature_c) FILTER (WHERE pos < floor(n * CAST(0.8 AS DOUBLE))) AS mt,
              stddev_pop(temperature_c) FILTER (WHERE pos < floor(n * CAST(0.8 AS DOUBLE))) AS s_t,
              avg(humidity_pct) FILTER (WHERE pos < floor(n * CAST(0.8 AS DOUBLE))) AS mh,
              stddev_pop(humidity_pct) FILTER (WHERE pos < floor(n * CAST(0.8 AS DOUBLE))) AS sh FROM p)
SELECT reading_id, meter_id,
       (energy_kwh - me) / CASE WHEN coalesce(se, 0) = 0 THEN 1 ELSE se END AS z_energy_kwh,
       (temperature_c - mt) / CASE WHEN coalesce(s_t, 0) = 0 THEN 1 ELSE s_t END AS z_temperature_c,
       (humidity_pct - mh) / CASE WHEN coalesce(sh, 0) = 0 THEN 1 ELSE sh END AS z_humidity_pct
FROM p, st
