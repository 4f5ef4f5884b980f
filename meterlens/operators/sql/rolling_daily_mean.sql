-- Seven-day trailing mean of present daily totals; the first six days have no row.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS kwh FROM v GROUP BY ALL),
r AS (SELECT meter_id, date, avg(kwh) OVER w AS avg_kwh, row_number() OVER w2 AS i FROM d
      WINDOW w AS (PARTITION BY meter_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
             w2 AS (PARTITION BY meter_id ORDER BY date))
SELECT meter_id, date, avg_kwh FROM r WHERE i >= 7
