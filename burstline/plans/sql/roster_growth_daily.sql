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
firsts AS (SELECT user_id, min(arrival_ms) AS first_ms FROM merged WHERE user_id IS NOT NULL GROUP BY user_id),
per_day AS (SELECT CAST(first_ms // 86400000 AS INTEGER) AS d, count(*) AS new_users FROM firsts GROUP BY 1),
days AS (SELECT unnest(range(min(d), max(d) + 1)) AS d FROM per_day)
SELECT CAST(DATE '1970-01-01' + CAST(days.d AS INTEGER) AS DATE) AS day, coalesce(new_users, 0) AS new_users,
       CAST(sum(coalesce(new_users, 0)) OVER (ORDER BY days.d) AS BIGINT) AS total_users
FROM days LEFT JOIN per_day USING (d)
