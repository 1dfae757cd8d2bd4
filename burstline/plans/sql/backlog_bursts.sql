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
ordered AS (
  -- One tie order for copies of a record, shared by every window below.
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrival_ms, seq, sensor, kafka_partition) AS rn
  FROM merged WHERE user_id IS NOT NULL
),
gaps AS (
  SELECT *, coalesce(arrival_ms - lag(arrival_ms) OVER (PARTITION BY user_id ORDER BY rn), 0) AS gap_ms
  FROM ordered
),
bursts AS (
  SELECT *, gap_ms >= 5000 AS is_reset,
         sum(CASE WHEN gap_ms >= 5000 THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY rn
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst_no
  FROM gaps
),
stats AS (
  SELECT *,
         CAST(sum(CASE WHEN is_reset THEN 0 ELSE 1 END) OVER wb AS BIGINT) AS count,
         CAST(sum(CASE WHEN is_reset THEN 0 ELSE (gap_ms + 5) // 10 END) OVER wb AS BIGINT) AS elapsed_cs
  FROM bursts
  WINDOW wb AS (PARTITION BY user_id, burst_no ORDER BY rn
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
annotated AS (
  SELECT *, CASE WHEN is_reset THEN 0 ELSE (gap_ms + 5) // 10 END AS inc_cs,
         is_reset OR rn = 1 AS is_burst_start
  FROM stats
)
SELECT user_id, CAST(burst_no AS BIGINT) AS burst_no, count(*) AS records,
       min(arrival_ms - time_ms) AS min_delay_ms, max(arrival_ms - time_ms) AS max_delay_ms
FROM annotated GROUP BY user_id, burst_no HAVING min(arrival_ms - time_ms) > 600000
