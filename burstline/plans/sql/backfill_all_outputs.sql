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
keyed_users AS (SELECT DISTINCT user_id FROM merged WHERE user_id IS NOT NULL)
SELECT 'all-sensors' AS output, (SELECT count(*) FROM merged) AS row_count
UNION ALL SELECT 'stats', (SELECT count(*) FROM merged WHERE user_id IS NOT NULL)
UNION ALL SELECT 'user-ids', (SELECT count(*) FROM keyed_users)
UNION ALL SELECT 'linear_acceleration_rounded', (SELECT count(*) FROM linear_acceleration)
