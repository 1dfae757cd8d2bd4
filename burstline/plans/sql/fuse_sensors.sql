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
records AS (
  SELECT * FROM merged WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sensor, kafka_partition, seq) = 1
),
latest AS (
  -- One record per sensor and device time: the last to arrive.
  SELECT * FROM records WHERE sensor <> 'accelerometer' AND time_ms >= 1000000000000
  QUALIFY row_number() OVER (PARTITION BY user_id, session_id, sensor, time_ms
                             ORDER BY arrival_ms DESC, seq DESC, kafka_partition DESC) = 1
),
base AS (SELECT * FROM records WHERE sensor = 'accelerometer'),
lin AS (SELECT * FROM latest WHERE sensor = 'linear_acceleration'),
gyr AS (SELECT * FROM latest WHERE sensor = 'gyroscope'),
lux AS (SELECT * FROM latest WHERE sensor = 'light')
SELECT base.user_id, base.session_id, base.time_ms, base.kafka_partition, base.seq AS kafka_offset,
       base.readings AS accelerometer,
       lin.readings AS linear_acceleration, base.time_ms - lin.time_ms AS linear_acceleration_age_ms,
       gyr.readings AS gyroscope, base.time_ms - gyr.time_ms AS gyroscope_age_ms,
       lux.readings AS light, base.time_ms - lux.time_ms AS light_age_ms
FROM base
ASOF LEFT JOIN lin ON base.user_id = lin.user_id AND base.session_id = lin.session_id AND base.time_ms >= lin.time_ms
ASOF LEFT JOIN gyr ON base.user_id = gyr.user_id AND base.session_id = gyr.session_id AND base.time_ms >= gyr.time_ms
ASOF LEFT JOIN lux ON base.user_id = lux.user_id AND base.session_id = lux.session_id AND base.time_ms >= lux.time_ms
