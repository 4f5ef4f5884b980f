-- Energy per reported appliance and its share of the appliance total.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
long AS (
  UNPIVOT (SELECT meter_id, sum(ac_kwh) AS ac_kwh, sum(lighting_kwh) AS lighting_kwh, sum(kitchen_kwh) AS kitchen_kwh,
                  sum(fan_kwh) AS fan_kwh, sum(entertainment_kwh) AS entertainment_kwh, sum(other_kwh) AS other_kwh
           FROM v GROUP BY meter_id)
  ON ac_kwh, lighting_kwh, kitchen_kwh, fan_kwh, entertainment_kwh, other_kwh INTO NAME appliance VALUE kwh)
SELECT meter_id, appliance, kwh,
       CASE WHEN sum(kwh) OVER (PARTITION BY meter_id) = 0 THEN NULL
            ELSE kwh * 100.0 / sum(kwh) OVER (PARTITION BY meter_id) END AS share_pct
FROM long
