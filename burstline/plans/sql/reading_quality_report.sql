WITH merged AS (
  SELECT user_id, time_ms, coalesce(session_id, '') AS session_id, readings, 'accelerometer' AS sensor,
         epoch_us(kafka_ts) // 1000 AS arrival_ms, kafka_offset AS seq, kafka_partition FROM accelerometer
  UNION ALL
  SELECT user_id, time_ms, coalesce(session_id, ''), readings, 'linear_acceleration',
         epoch_us(kafka_ts) // 1000, kafka_offset, kafka_partition FROM linear_acceleration
  UNION ALL
  SELECT user_id, time_ms, coalesce(session_id, ''), readings, 'gyroscope',
         epoch_us(kafka_ts) // 1000, kafka_offset, kafka_partition FROM gyroscope
  UNION ALL
  SELECT user_id, time_ms, coalesce(session_id, ''), readings, 'light',
         epoch_us(kafka_ts) // 1000, kafka_offset, kafka_partition FROM light
)
SELECT user_id, sensor, count(*) AS rows,
       count(*) FILTER (WHERE len(readings) = 0) AS empty,
       count(*) FILTER (WHERE len(readings) > 0 AND len(readings) <> CASE WHEN sensor = 'light' THEN 1 ELSE 3 END) AS wrong_length,
       count(*) FILTER (WHERE list_bool_or(list_transform(readings, lambda v: isnan(v)))) AS has_nan,
       count(*) FILTER (WHERE list_bool_or(list_transform(readings, lambda v: isinf(v)))) AS has_inf,
       count(*) FILTER (WHERE list_bool_or(list_transform(readings, lambda v: isfinite(v) AND abs(CAST(v AS DOUBLE)) > 21.474836))) AS clamped,
       count(*) FILTER (WHERE time_ms < 1000000000000) AS bad_clock
FROM merged WHERE user_id IS NOT NULL GROUP BY user_id, sensor
