-- Monthly bills with readings received later than 48 hours after the month: as issued and as they stand now.
WITH v AS (SELECT DISTINCT meter_id, ts, reading_id, received_at, seq, energy_kwh AS e, CAST(date_trunc('month', ts) AS DATE) AS month
           FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
t AS (SELECT *, received_at <= CAST(month AS TIMESTAMP) + INTERVAL 1 MONTH + INTERVAL 48 HOUR AS known FROM v),
now AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, seq DESC, reading_id DESC) = 1),
old AS (SELECT * FROM t WHERE known QUALIFY row_number() OVER (PARTITION BY meter_id, ts ORDER BY received_at DESC, seq DESC, reading_id DESC) = 1),
late AS (SELECT meter_id, month, count(*) AS late_readings FROM t WHERE NOT known GROUP BY ALL),
c AS (SELECT meter_id, month, sum(e) AS current_kwh FROM now GROUP BY ALL),
i AS (SELECT meter_id, month, sum(e) AS issued_kwh FROM old GROUP BY ALL)
SELECT late.meter_id, late.month, coalesce(issued_kwh, 0) AS issued_kwh, current_kwh, late_readings,
       coalesce(issued_kwh, 0) * coalesce(tariff_per_kwh, 6.5) AS issued_cost, current_kwh * coalesce(tariff_per_kwh, 6.5) AS current_cost
FROM late JOIN c USING (meter_id, month) LEFT JOIN i USING (meter_id, month) LEFT JOIN meters USING (meter_id)
