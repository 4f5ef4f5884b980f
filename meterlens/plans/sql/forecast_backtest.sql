-- Holt-Winters fitted on the first 80% of days, forecasting all the rest from that origin.
WITH RECURSIVE v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
d0 AS (SELECT meter_id, CAST(ts AS DATE) AS date, sum(energy_kwh) AS y FROM v GROUP BY ALL),
d1 AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY date) - 1 AS t, count(*) OVER (PARTITION BY meter_id) AS n FROM d0),
d AS (SELECT * FROM d1 WHERE t < floor(n * CAST(0.8 AS DOUBLE)) AND floor(n * CAST(0.8 AS DOUBLE)) < n),
m AS (SELECT meter_id, count(*) AS n, max(date) AS last_date, avg(y) FILTER (WHERE t < 7) AS l0,
             (avg(y) FILTER (WHERE t >= 7 AND t < 14) - avg(y) FILTER (WHERE t < 7)) / 7 AS b0
      FROM d GROUP BY ALL HAVING count(*) >= 14),
s0 AS (SELECT d.meter_id, list(d.y - m.l0 ORDER BY d.t) AS s FROM d JOIN m USING (meter_id) WHERE d.t < 7 GROUP BY ALL),
g AS (SELECT CAST(a AS DOUBLE) / 10 AS ga FROM range(1, 10) r(a)),
r(meter_id, ga, gb, gc, t, l, b, s, sse) AS (
  SELECT m.meter_id, ga.ga, gb.ga, gc.ga, CAST(7 AS BIGINT), CAST(m.l0 AS DOUBLE), CAST(m.b0 AS DOUBLE), CAST(s0.s AS DOUBLE[]), CAST(0 AS DOUBLE)
  FROM m JOIN s0 USING (meter_id), g ga, g gb, g gc
  UNION ALL
  SELECT r.meter_id, r.ga, r.gb, r.gc, r.t + 1,
         r.ga * (d.y - r.s[1]) + (1 - r.ga) * (r.l + r.b),
         r.gb * ((r.ga * (d.y - r.s[1]) + (1 - r.ga) * (r.l + r.b)) - r.l) + (1 - r.gb) * r.b,
         list_append(r.s[2:7], r.gc * (d.y - r.l - r.b) + (1 - r.gc) * r.s[1]),
         r.sse + (d.y - (r.l + r.b + r.s[1])) * (d.y - (r.l + r.b + r.s[1]))
  FROM r JOIN d ON d.meter_id = r.meter_id AND d.t = r.t),
fin AS (SELECT r.* FROM r JOIN m ON m.meter_id = r.meter_id AND r.t = m.n),
best AS (SELECT meter_id, arg_min({'a': ga, 'b': gb, 'c': gc, 'l': l, 'tr': b, 's': s}, (sse, ga, gb, gc)) AS x
         FROM fin GROUP BY ALL),
f AS (SELECT best.meter_id, m.last_date, m.n, CAST(h AS INTEGER) AS h, x.a AS alpha, x.b AS beta, x.c AS gamma,
             x.l + h * x.tr + x.s[CAST((h - 1) % 7 AS INTEGER) + 1] AS forecast
      FROM best JOIN m USING (meter_id), range(1, 400) q(h)),
act AS (SELECT d1.meter_id, d1.y, d1.t FROM d1),
e AS (SELECT f.meter_id, f.n AS k, a.y, f.forecast FROM f JOIN act a ON a.meter_id = f.meter_id AND a.t = f.n + f.h - 1)
SELECT meter_id, CAST(any_value(k) AS INTEGER) AS train_days, CAST(count(*) AS INTEGER) AS test_days,
       avg(abs(y - forecast)) AS mae, sqrt(avg((y - forecast) ^ 2)) AS rmse,
       CASE WHEN var_pop(y) = 0 THEN NULL ELSE 1 - sum((y - forecast) ^ 2) / (var_pop(y) * count(*)) END AS r2
FROM e GROUP BY meter_id
