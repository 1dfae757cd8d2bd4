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
SELECT user_id, session_id,
       count(*) FILTER (WHERE sensor = 'accelerometer') AS accelerometer_rows,
       count(*) FILTER (WHERE sensor = 'linear_acceleration') AS linear_acceleration_rows,
       count(*) FILTER (WHERE sensor = 'gyroscope') AS gyroscope_rows,
       count(*) FILTER (WHERE sensor = 'light') AS light_rows,
       min(time_ms) AS min_time_ms, max(time_ms) AS max_time_ms,
       min(arrival_ms) AS min_arrival_ms, max(arrival_ms) AS max_arrival_ms
FROM merged WHERE user_id IS NOT NULL GROUP BY user_id, session_id
