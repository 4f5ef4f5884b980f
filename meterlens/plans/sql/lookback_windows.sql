-- Each day from the 15th with its 14 previous scaled daily totals.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS total FROM v GROUP BY ALL),
s AS (SELECT *, CASE WHEN max(total) OVER m = min(total) OVER m THEN 0.0
                     ELSE (total - min(total) OVER m) / (max(total) OVER m - min(total) OVER m) END AS scaled
      FROM d WINDOW m AS (PARTITION BY meter_id)),
w AS (SELECT *, row_number() OVER o - 1 AS t, list(scaled) OVER (o ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS inputs
      FROM s WINDOW o AS (PARTITION BY meter_id ORDER BY date)),
p AS (SELECT *, CAST(t - 14 AS INTEGER) AS pair, count(*) OVER (PARTITION BY meter_id) AS pp FROM w WHERE t >= 14)
SELECT meter_id, date, pair, inputs, scaled AS label,
       CASE WHEN pair < floor(pp * CAST(0.8 AS DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM p
