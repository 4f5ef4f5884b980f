-- Headline figures per meter, peaks and the efficiency score.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
hourly AS (SELECT meter_id, hour(ts) AS k, avg(energy_kwh) AS m FROM v GROUP BY ALL),
dows AS (SELECT meter_id, isodow(ts) - 1 AS k, avg(energy_kwh) AS m FROM v GROUP BY ALL),
months AS (SELECT meter_id, month(ts) AS k, avg(energy_kwh) AS m FROM v GROUP BY ALL),
ph AS (SELECT meter_id, arg_max(k, (m, -k)) AS k FROM hourly GROUP BY ALL),
pd AS (SELECT meter_id, arg_max(k, (m, -k)) AS k FROM dows GROUP BY ALL),
pm AS (SELECT meter_id, arg_max(k, (m, -k)) AS k FROM months GROUP BY ALL),
base AS (
  SELECT meter_id, sum(energy_kwh) AS total_kwh, count(DISTINCT CAST(ts AS DATE)) AS days,
         avg(energy_kwh) AS mean_kwh, max(energy_kwh) AS max_kwh, min(energy_kwh) AS min_kwh,
         stddev_samp(energy_kwh) AS std_kwh, count(*) AS records
  FROM v GROUP BY ALL)
SELECT b.meter_id, total_kwh, days, total_kwh / days AS avg_daily_kwh, mean_kwh, max_kwh, min_kwh, std_kwh,
       records, CAST(ph.k AS INTEGER) AS peak_hour,
       printf('%02d:00 – %02d:00', ph.k, ph.k + 1) AS peak_hour_label,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][pd.k + 1] AS peak_day,
       ['January','February','March','April','May','June','July','August','September','October',
        'November','December'][pm.k] AS peak_month,
       CASE WHEN std_kwh IS NULL OR round_even(round(total_kwh / days, 10) * 100, 0) = 0 THEN NULL
            ELSE CAST(floor(least(greatest(100 - 10 * (round_even(round(std_kwh, 10) * 1000, 0) / 1000)
                 / (round_even(round(total_kwh / days, 10) * 100, 0) / 100), 70), 95) + 0.5) AS INTEGER) END AS efficiency_score
FROM base b JOIN ph USING (meter_id) JOIN pd USING (meter_id) JOIN pm USING (meter_id)
