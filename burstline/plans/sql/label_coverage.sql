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
reports AS (
  SELECT label_id, user_id, session_id,
         CASE WHEN replace(lower(trim(activity)), ' ', '_') IN ('still', 'walking', 'running', 'cycling', 'in_vehicle')
              THEN replace(lower(trim(activity)), ' ', '_') END AS activity,
         CAST(ceil(start_ms / 1000) AS BIGINT) AS lo, CAST(ceil(end_ms / 1000) AS BIGINT) AS hi
  FROM (SELECT DISTINCT * FROM activity_labels)
  WHERE user_id IS NOT NULL AND start_ms < end_ms
),
seconds AS (
  SELECT DISTINCT user_id, session_id, CAST(floor(time_ms / 1000) AS BIGINT) AS s
  FROM merged
  WHERE user_id IS NOT NULL AND sensor IN ('accelerometer', 'linear_acceleration', 'gyroscope')
),
covered AS (
  SELECT r.label_id, count(*) AS covered_s
  FROM reports r JOIN seconds x ON r.user_id = x.user_id AND r.session_id = x.session_id
  WHERE x.s >= r.lo AND x.s < r.hi
  GROUP BY r.label_id
)
SELECT r.label_id, r.user_id, r.session_id, r.activity, r.hi - r.lo AS span_s,
       coalesce(c.covered_s, 0) AS covered_s,
       CASE WHEN r.hi - r.lo > 0 THEN coalesce(c.covered_s, 0) / (r.hi - r.lo) END AS coverage
FROM reports r LEFT JOIN covered c USING (label_id)
