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
SELECT sensor, count(*) AS rows, count(*) FILTER (WHERE user_id IS NULL) AS null_keys,
       count(*) - count(DISTINCT (kafka_partition, seq)) AS replayed,
       count(DISTINCT (kafka_partition, seq))
         - count(DISTINCT (coalesce(user_id, '<null>'), user_id IS NULL, time_ms, session_id,
                           list_transform(readings, lambda v: CASE WHEN isnan(v) THEN 'NaN' ELSE CAST(v AS VARCHAR) END))) AS resent,
       count(*) FILTER (WHERE time_ms < 1000000000000) AS bad_clock
FROM merged GROUP BY sensor
