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
steps AS (
  SELECT user_id, sensor, time_ms - lag(time_ms) OVER (PARTITION BY user_id, sensor, session_id
         ORDER BY time_ms, arrival_ms, seq, kafka_partition) AS step
  FROM merged WHERE user_id IS NOT NULL
),
med AS (
  SELECT user_id, sensor, quantile_disc(step, 0.5) AS median_gap_ms FROM steps WHERE step > 0
  GROUP BY user_id, sensor
),
counts AS (SELECT user_id, sensor, count(*) AS rows FROM merged WHERE user_id IS NOT NULL GROUP BY user_id, sensor)
SELECT c.user_id, c.sensor, c.rows, m.median_gap_ms, 1000.0 / m.median_gap_ms AS rate_hz
FROM counts c LEFT JOIN med m USING (user_id, sensor)
