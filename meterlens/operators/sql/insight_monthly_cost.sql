-- Monthly bill at 6.5 per kWh over 12 months and a 12% scheduling saving.
WITH v AS (SELECT DISTINCT * FROM readings WHERE ts IS NOT NULL AND energy_kwh IS NOT NULL AND NOT isnan(energy_kwh)),
s AS (SELECT meter_id, sum(energy_kwh) AS total_kwh FROM v GROUP BY ALL),
c AS (SELECT *, round_even(round(total_kwh / 12.0 * 6.5, 10), 0) + 0.0 AS monthly_cost FROM s)
SELECT meter_id, total_kwh, monthly_cost, round_even(round(0.12 * monthly_cost, 10), 0) + 0.0 AS saving, 'info' AS severity FROM c
