-- Latest threshold change per meter.
WITH best AS (
  SELECT meter_id, arg_max({'setting_id': setting_id, 'set_at': set_at, 'd': daily_threshold_kwh,
                            'h': hourly_threshold_kwh}, (set_at, setting_id)) AS b
  FROM alert_settings GROUP BY ALL)
SELECT meter_id, b.setting_id AS setting_id, b.set_at AS set_at, b.d AS daily_threshold_kwh, b.h AS hourly_threshold_kwh
FROM best
