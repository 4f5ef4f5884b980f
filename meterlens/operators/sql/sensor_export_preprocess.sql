-- Minute sensor exports to a gap-filled, outlier-capped hourly series per meter.
WITH m AS (SELECT meter_id, try_strptime(trim(date) || ' ' || trim(time), '%d/%m/%Y %H:%M:%S') AS ts,
                  CASE WHEN lower(trim(global_active_power)) IN ('?', '', 'nan', 'n/a', 'na', 'null', 'none') THEN NULL ELSE nullif(try_cast(trim(global_active_power) AS DOUBLE), 'NaN'::DOUBLE) END AS gap,
                  CASE WHEN lower(trim(global_reactive_power)) IN ('?', '', 'nan', 'n/a', 'na', 'null', 'none') THEN NULL ELSE nullif(try_cast(trim(global_reactive_power) AS DOUBLE), 'NaN'::DOUBLE) END AS global_reactive_power, CASE WHEN lower(trim(voltage)) IN ('?', '', 'nan', 'n/a', 'na', 'null', 'none') THEN NULL ELSE nullif(try_cast(trim(voltage) AS DOUBLE), 'NaN'::DOUBLE) END AS voltage, CASE WHEN lower(trim(global_intensity)) IN ('?', '', 'nan', 'n/a', 'na', 'null', 'none') THEN NULL ELSE nullif(try_cast(trim(global_intensity) AS DOUBLE), 'NaN'::DOUBLE) END AS global_intensity, CASE WHEN lower(trim(sub_metering_1)) IN ('?', '', 'nan', 'n/a', 'na', 'null', 'none') THEN NULL ELSE nullif(try_cast(trim(sub_metering_1) AS DOUBLE), 'NaN'::DOUBLE) END AS sub_metering_1, CASE WHEN lower(trim(sub_metering_2)) IN ('?', '', 'nan', 'n/a', 'na', 'null', 'none') THEN NULL ELSE nullif(try_cast(trim(sub_metering_2) AS DOUBLE), 'NaN'::DOUBLE) END AS sub_metering_2, CASE WHEN lower(trim(sub_metering_3)) IN ('?', '', 'nan', 'n/a', 'na', 'null', 'none') THEN NULL ELSE nullif(try_cast(trim(sub_metering_3) AS DOUBLE), 'NaN'::DOUBLE) END AS sub_metering_3
           FROM sensor_minutes),
b AS (SELECT meter_id, date_trunc('hour', ts) AS ts, avg(gap) AS energy_kwh, coalesce(stddev_samp(gap), 0.0) AS energy_std,
             max(gap) AS energy_max, min(gap) AS energy_min, avg(global_reactive_power) AS global_reactive_power_mean, avg(voltage) AS voltage_mean, avg(global_intensity) AS global_intensity_mean, avg(sub_metering_1) AS sub_metering_1_mean, avg(sub_metering_2) AS sub_metering_2_mean, avg(sub_metering_3) AS sub_metering_3_mean
      FROM m WHERE ts IS NOT NULL GROUP BY ALL),
sp AS (SELECT meter_id, unnest(generate_series(a, z, INTERVAL 1 HOUR)) AS ts
       FROM (SELECT meter_id, min(ts) AS a, max(ts) AS z FROM b GROUP BY ALL)),
j AS (SELECT sp.meter_id, sp.ts, coalesce(b.energy_std, 0.0) AS energy_std, b.energy_kwh, b.energy_max, b.energy_min, b.global_reactive_power_mean, b.voltage_mean, b.global_intensity_mean, b.sub_metering_1_mean, b.sub_metering_2_mean, b.sub_metering_3_mean,
             epoch_us(sp.ts) // 3600000000 AS h FROM sp LEFT JOIN b USING (meter_id, ts)),
k AS (SELECT *, last_value(energy_kwh IGNORE NULLS) OVER bk AS p_energy_kwh, last_value(CASE WHEN energy_kwh IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS ph_energy_kwh,
        first_value(energy_kwh IGNORE NULLS) OVER ah AS n_energy_kwh, first_value(CASE WHEN energy_kwh IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nh_energy_kwh, last_value(energy_max IGNORE NULLS) OVER bk AS p_energy_max, last_value(CASE WHEN energy_max IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS ph_energy_max,
        first_value(energy_max IGNORE NULLS) OVER ah AS n_energy_max, first_value(CASE WHEN energy_max IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nh_energy_max, last_value(energy_min IGNORE NULLS) OVER bk AS p_energy_min, last_value(CASE WHEN energy_min IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS ph_energy_min,
        first_value(energy_min IGNORE NULLS) OVER ah AS n_energy_min, first_value(CASE WHEN energy_min IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nh_energy_min, last_value(global_reactive_power_mean IGNORE NULLS) OVER bk AS p_global_reactive_power_mean, last_value(CASE WHEN global_reactive_power_mean IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS ph_global_reactive_power_mean,
        first_value(global_reactive_power_mean IGNORE NULLS) OVER ah AS n_global_reactive_power_mean, first_value(CASE WHEN global_reactive_power_mean IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nh_global_reactive_power_mean, last_value(voltage_mean IGNORE NULLS) OVER bk AS p_voltage_mean, last_value(CASE WHEN voltage_mean IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS ph_voltage_mean,
        first_value(voltage_mean IGNORE NULLS) OVER ah AS n_voltage_mean, first_value(CASE WHEN voltage_mean IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nh_voltage_mean, last_value(global_intensity_mean IGNORE NULLS) OVER bk AS p_global_intensity_mean, last_value(CASE WHEN global_intensity_mean IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS ph_global_intensity_mean,
        first_value(global_intensity_mean IGNORE NULLS) OVER ah AS n_global_intensity_mean, first_value(CASE WHEN global_intensity_mean IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nh_global_intensity_mean, last_value(sub_metering_1_mean IGNORE NULLS) OVER bk AS p_sub_metering_1_mean, last_value(CASE WHEN sub_metering_1_mean IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS ph_sub_metering_1_mean,
        first_value(sub_metering_1_mean IGNORE NULLS) OVER ah AS n_sub_metering_1_mean, first_value(CASE WHEN sub_metering_1_mean IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nh_sub_metering_1_mean, last_value(sub_metering_2_mean IGNORE NULLS) OVER bk AS p_sub_metering_2_mean, last_value(CASE WHEN sub_metering_2_mean IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS ph_sub_metering_2_mean,
        first_value(sub_metering_2_mean IGNORE NULLS) OVER ah AS n_sub_metering_2_mean, first_value(CASE WHEN sub_metering_2_mean IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nh_sub_metering_2_mean, last_value(sub_metering_3_mean IGNORE NULLS) OVER bk AS p_sub_metering_3_mean, last_value(CASE WHEN sub_metering_3_mean IS NOT NULL THEN h END IGNORE NULLS) OVER bk AS ph_sub_metering_3_mean,
        first_value(sub_metering_3_mean IGNORE NULLS) OVER ah AS n_sub_metering_3_mean, first_value(CASE WHEN sub_metering_3_mean IS NOT NULL THEN h END IGNORE NULLS) OVER ah AS nh_sub_metering_3_mean
      FROM j WINDOW bk AS (PARTITION BY meter_id ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                    ah AS (PARTITION BY meter_id ORDER BY h ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
f AS (SELECT meter_id, ts, energy_std, CASE WHEN energy_kwh IS NOT NULL THEN energy_kwh WHEN ph_energy_kwh IS NULL OR h - ph_energy_kwh > 6 THEN NULL WHEN nh_energy_kwh IS NULL THEN p_energy_kwh
             ELSE p_energy_kwh + (n_energy_kwh - p_energy_kwh) * (h - ph_energy_kwh) / (nh_energy_kwh - ph_energy_kwh) END AS energy_kwh, CASE WHEN energy_max IS NOT NULL THEN energy_max WHEN ph_energy_max IS NULL OR h - ph_energy_max > 6 THEN NULL WHEN nh_energy_max IS NULL THEN p_energy_max
             ELSE p_energy_max + (n_energy_max - p_energy_max) * (h - ph_energy_max) / (nh_energy_max - ph_energy_max) END AS energy_max, CASE WHEN energy_min IS NOT NULL THEN energy_min WHEN ph_energy_min IS NULL OR h - ph_energy_min > 6 THEN NULL WHEN nh_energy_min IS NULL THEN p_energy_min
             ELSE p_energy_min + (n_energy_min - p_energy_min) * (h - ph_energy_min) / (nh_energy_min - ph_energy_min) END AS energy_min, CASE WHEN global_reactive_power_mean IS NOT NULL THEN global_reactive_power_mean WHEN ph_global_reactive_power_mean IS NULL OR h - ph_global_reactive_power_mean > 6 THEN NULL WHEN nh_global_reactive_power_mean IS NULL THEN p_global_reactive_power_mean
             ELSE p_global_reactive_power_mean + (n_global_reactive_power_mean - p_global_reactive_power_mean) * (h - ph_global_reactive_power_mean) / (nh_global_reactive_power_mean - ph_global_reactive_power_mean) END AS global_reactive_power_mean, CASE WHEN voltage_mean IS NOT NULL THEN voltage_mean WHEN ph_voltage_mean IS NULL OR h - ph_voltage_mean > 6 THEN NULL WHEN nh_voltage_mean IS NULL THEN p_voltage_mean
             ELSE p_voltage_mean + (n_voltage_mean - p_voltage_mean) * (h - ph_voltage_mean) / (nh_voltage_mean - ph_voltage_mean) END AS voltage_mean, CASE WHEN global_intensity_mean IS NOT NULL THEN global_intensity_mean WHEN ph_global_intensity_mean IS NULL OR h - ph_global_intensity_mean > 6 THEN NULL WHEN nh_global_intensity_mean IS NULL THEN p_global_intensity_mean
             ELSE p_global_intensity_mean + (n_global_intensity_mean - p_global_intensity_mean) * (h - ph_global_intensity_mean) / (nh_global_intensity_mean - ph_global_intensity_mean) END AS global_intensity_mean, CASE WHEN sub_metering_1_mean IS NOT NULL THEN sub_metering_1_mean WHEN ph_sub_metering_1_mean IS NULL OR h - ph_sub_metering_1_mean > 6 THEN NULL WHEN nh_sub_metering_1_mean IS NULL THEN p_sub_metering_1_mean
             ELSE p_sub_metering_1_mean + (n_sub_metering_1_mean - p_sub_metering_1_mean) * (h - ph_sub_metering_1_mean) / (nh_sub_metering_1_mean - ph_sub_metering_1_mean) END AS sub_metering_1_mean, CASE WHEN sub_metering_2_mean IS NOT NULL THEN sub_metering_2_mean WHEN ph_sub_metering_2_mean IS NULL OR h - ph_sub_metering_2_mean > 6 THEN NULL WHEN nh_sub_metering_2_mean IS NULL THEN p_sub_metering_2_mean
             ELSE p_sub_metering_2_mean + (n_sub_metering_2_mean - p_sub_metering_2_mean) * (h - ph_sub_metering_2_mean) / (nh_sub_metering_2_mean - ph_sub_metering_2_mean) END AS sub_metering_2_mean, CASE WHEN sub_metering_3_mean IS NOT NULL THEN sub_metering_3_mean WHEN ph_sub_metering_3_mean IS NULL OR h - ph_sub_metering_3_mean > 6 THEN NULL WHEN nh_sub_metering_3_mean IS NULL THEN p_sub_metering_3_mean
             ELSE p_sub_metering_3_mean + (n_sub_metering_3_mean - p_sub_metering_3_mean) * (h - ph_sub_metering_3_mean) / (nh_sub_metering_3_mean - ph_sub_metering_3_mean) END AS sub_metering_3_mean FROM k),
g AS (SELECT * FROM f WHERE energy_kwh IS NOT NULL AND energy_kwh > 0),
q AS (SELECT meter_id, quantile_cont(energy_kwh, 0.01) AS p1, quantile_cont(energy_kwh, 0.99) AS p99 FROM g GROUP BY ALL)
SELECT g.meter_id, g.ts,
       least(greatest(energy_kwh, greatest(0.0, p1 - 1.5 * (p99 - p1))), p99 + 1.5 * (p99 - p1)) AS energy_kwh,
       energy_std, energy_max, energy_min, global_reactive_power_mean, voltage_mean, global_intensity_mean, sub_metering_1_mean, sub_metering_2_mean, sub_metering_3_mean,
       energy_kwh < p1 - 1.5 * (p99 - p1) OR energy_kwh > p99 + 1.5 * (p99 - p1) AS was_capped,
       CAST(hour(g.ts) AS INTEGER) AS hour, CAST(isodow(g.ts) - 1 AS INTEGER) AS day_of_week, CAST(month(g.ts) AS INTEGER) AS month,
       CAST(dayofyear(g.ts) AS INTEGER) AS day_of_year, CAST(CASE WHEN isodow(g.ts) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM g JOIN q USING (meter_id)
