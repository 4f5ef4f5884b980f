-- Hourly series per meter with the first six hours of each gap interpolated.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
b AS (SELECT meter_id, date_trunc('hour', ts) AS ts, avg(energy_kwh) AS e, coalesce(stddev_samp(energy_kwh), 0) AS sd,
             max(energy_kwh) AS mx, min(energy_kwh) AS mn, count(*) AS readings FROM v GROUP BY ALL),
sp AS (SELECT meter_id, unnest(generate_series(a, z, INTERVAL 1 HOUR)) AS ts
       FROM (SELECT meter_id, min(ts) AS a, max(ts) AS z FROM b GROUP BY ALL)),
j AS (SELECT sp.meter_id, sp.ts, b.e, coalesce(b.sd, 0.0) AS sd, b.mx, b.mn, coalesce(b.readings, 0) AS readings,
             b.readings IS NULL AS filled, epoch_us(sp.ts) // 3600000000 AS h
      FROM sp LEFT JOIN b USING (meter_id, ts)),
k AS (SELECT *,
        last_value(e IGNORE NULLS) OVER bk AS pe, last_value(CASE WHEN e IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS ph,
        first_value(e IGNORE NULLS) OVER ah AS ne, first_value(CASE WHEN e IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nh,
        last_value(mx IGNORE NULLS) OVER bk AS pmx, last_value(CASE WHEN mx IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS pmxh,
        first_value(mx IGNORE NULLS) OVER ah AS nmx, first_value(CASE WHEN mx IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nmxh,
        last_value(mn IGNORE NULLS) OVER bk AS pmn, last_value(CASE WHEN mn IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS pmnh,
        first_value(mn IGNORE NULLS) OVER ah AS nmn, first_value(CASE WHEN mn IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nmnh
      FROM j
      WINDOW bk AS (PARTITION BY meter_id ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             ah AS (PARTITION BY meter_id ORDER BY h ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
f AS (SELECT meter_id, ts, sd, readings, filled,
        CASE WHEN e IS NOT NULL THEN e WHEN ph IS NULL OR h - ph > 6 THEN NULL WHEN nh IS NULL THEN pe
             ELSE pe + (ne - pe) * (h - ph) / (nh - ph) END AS energy_kwh,
        CASE WHEN mx IS NOT NULL THEN mx WHEN pmxh IS NULL OR h - pmxh > 6 THEN NULL WHEN nmxh IS NULL THEN pmx
             ELSE pmx + (nmx - pmx) * (h - pmxh) / (nmxh - pmxh) END AS energy_max,
        CASE WHEN mn IS NOT NULL THEN mn WHEN pmnh IS NULL OR h - pmnh > 6 THEN NULL WHEN nmnh IS NULL THEN pmn
             ELSE pmn + (nmn - pmn) * (h - pmnh) / (nmnh - pmnh) END AS energy_min
      FROM k)
SELECT meter_id, ts, energy_kwh, sd AS energy_std, energy_max, energy_min, readings, filled FROM f WHERE energy_kwh IS NOT NULL
