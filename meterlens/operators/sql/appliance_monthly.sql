-- Energy per appliance per month number, years pooled.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh))
UNPIVOT (SELECT meter_id, CAST(month(ts) AS INTEGER) AS month, sum(ac_kwh) AS ac_kwh, sum(lighting_kwh) AS lighting_kwh,
                sum(kitchen_kwh) AS kitchen_kwh, sum(fan_kwh) AS fan_kwh, sum(entertainment_kwh) AS entertainment_kwh,
                sum(other_kwh) AS other_kwh
         FROM v GROUP BY ALL)
ON ac_kwh, lighting_kwh, kitchen_kwh, fan_kwh, entertainment_kwh, other_kwh INTO NAME appliance VALUE kwh
