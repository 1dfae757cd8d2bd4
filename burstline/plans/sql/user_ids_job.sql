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
firsts AS (
  SELECT user_id, arrival_ms, seq, sensor, kafka_partition
  FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
              ORDER BY arrival_ms, seq, sensor, kafka_partition) AS rn
    FROM merged WHERE user_id IS NOT NULL
  ) WHERE rn = 1
)
SELECT f.arrival_ms AS time_ms,
       list_sort(list(g.user_id)) AS ids
FROM firsts f JOIN firsts g
  ON (g.arrival_ms, g.seq, g.sensor, g.kafka_partition, g.user_id)
     <= (f.arrival_ms, f.seq, f.sensor, f.kafka_partition, f.user_id)
GROUP BY f.user_id, f.arrival_ms
