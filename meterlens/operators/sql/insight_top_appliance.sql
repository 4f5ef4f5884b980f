-- Largest reported appliance and its share of total energy.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
t AS (SELECT meter_id, sum(energy_kwh) AS total,
             [{'kwh': sum(ac_kwh), 'p': 0, 'a': 'ac_kwh', 'n': count(ac_kwh)},
              {'kwh': sum(lighting_kwh), 'p': -1, 'a': 'lighting_kwh', 'n': count(lighting_kwh)},
              {'kwh': sum(kitchen_kwh), 'p': -2, 'a': 'kitchen_kwh', 'n': count(kitchen_kwh)},
              {'kwh': sum(fan_kwh), 'p': -3, 'a': 'fan_kwh', 'n': count(fan_kwh)},
              {'kwh': sum(entertainment_kwh), 'p': -4, 'a': 'entertainment_kwh', 'n': count(entertainment_kwh)},
              {'kwh': sum(other_kwh), 'p': -5, 'a': 'other_kwh', 'n': count(other_kwh)}] AS apps
      FROM v GROUP BY ALL),
u AS (SELECT meter_id, total, unnest(apps) AS app FROM t),
best AS (SELECT meter_id, any_value(total) AS total, arg_max(app, (app.kwh, app.p)) AS top
         FROM u WHERE app.n > 0 GROUP BY ALL),
p AS (SELECT meter_id, top.a AS appliance, round_even(round(top.kwh * 100.0 / total, 10) * 10, 0) / 10 + 0.0 AS top_pct
      FROM best WHERE total <> 0)
SELECT meter_id, appliance, top_pct, CASE WHEN top_pct > 30 THEN 'warning' ELSE 'info' END AS severity FROM p
