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
),
usable AS (
  SELECT lower(trim(user_id, ' ')) AS user_id,
         CASE WHEN time_ms < 1000000000000 THEN time_ms * 1000 ELSE time_ms END AS time_ms,
         session_id, readings, sensor, arrival_ms, seq, kafka_partition
  FROM merged
  WHERE trim(user_id, ' ') <> '' AND time_ms >= 1000000000
    AND len(readings) = CASE sensor WHEN 'light' THEN 1 ELSE 3 END
    AND len(list_filter(readings, lambda v: v IS NULL OR NOT isfinite(v))) = 0
)
SELECT * FROM usable
QUALIFY row_number() OVER (PARTITION BY user_id, time_ms, session_id, sensor, list_transform(readings, lambda v: v + 0.0::FLOAT)
                           ORDER BY arrival_ms, seq, kafka_partition) = 1
