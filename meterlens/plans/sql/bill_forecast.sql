-- Energy used in the month of each meter's last day, with the daily forecast to the month's end, and its cost.
-- A forecast beyond 14 days adds one week's trend for each further week to the same weekday's forecast.
WITH f AS ({{holt_winters_fit}}
),
v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS kwh FROM v GROUP BY ALL),
m AS (SELECT meter_id, max(date) AS last, CAST(date_trunc('month', max(date)) AS DATE) AS month FROM d GROUP BY ALL HAVING count(*) >= 14),
used AS (SELECT m.meter_id, last, month, sum(kwh) AS used_kwh FROM m JOIN d ON d.meter_id = m.meter_id AND d.date >= m.month GROUP BY ALL),
ahead AS (SELECT m.meter_id, sum(greatest(0, a.forecast + ((q.h - 1) // 7) * (b.forecast - a.forecast))) AS rest
          FROM m, range(1, 31) q(h), f a, f b
          WHERE a.meter_id = m.meter_id AND a.h = (q.h - 1) % 7 + 1 AND b.meter_id = m.meter_id AND b.h = a.h + 7
            AND last + CAST(q.h AS INTEGER) <= last_day(last) GROUP BY ALL)
SELECT used.meter_id, used.month, used_kwh, used_kwh + coalesce(rest, 0) AS expected_kwh, coalesce(tariff_per_kwh, 6.5) AS rate,
       (used_kwh + coalesce(rest, 0)) * coalesce(tariff_per_kwh, 6.5) AS expected_cost
FROM used LEFT JOIN ahead USING (meter_id) LEFT JOIN meters USING (meter_id)
