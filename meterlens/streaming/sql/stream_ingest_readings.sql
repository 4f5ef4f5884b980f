-- Every distinct reading once, values unchanged.
SELECT DISTINCT reading_id, meter_id, seq, ts, received_at, energy_kwh, temperature_c, humidity_pct, ac_kwh, lighting_kwh,
       kitchen_kwh, fan_kwh, entertainment_kwh, other_kwh FROM readings
