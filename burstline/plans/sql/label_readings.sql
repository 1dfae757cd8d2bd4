WITH merged AS (
    SELECT user_id, time_ms, session_id, readings, 'accelerometer' AS sensor, epoch_ms(kafka_ts) AS arrival_ms,
           kafka_offset AS seq, kafka_partition FROM accelerometer
    UNION ALL
    SELECT user_id, time_ms, session_id, readings, 'linear_acceleration' AS sensor, epoch_ms(kafka_ts) AS arrival_ms,
           kafka_offset AS seq, kafka_partition FROM linear_acceleration
    UNION ALL
    SELECT user_id, time_ms, session_id, readings, 'gyroscope' AS sensor, epoch_ms(kafka_ts) AS arrival_ms,
           kafka_offset AS seq, kafka_partition FROM gyroscope
    UNION ALL
    SELECT user_id, time_ms, session_id, readings, 'light' AS sensor, epoch_ms(kafka_ts) AS arrival_ms,
           kafka_offset AS seq, kafka_partition FROM light
), numbered AS (
    SELECT *, row_number() OVER () AS n FROM merged
), reports AS (
    SELECT DISTINCT label_id, user_id, session_id, start_ms, end_ms, reported_at,
           replace(lower(trim(activity)), ' ', '_') AS activity
    FROM activity_labels
), matches AS (
    SELECT n, label_id, r.activity,
           row_number() OVER (PARTITION BY n ORDER BY reported_at DESC NULLS LAST, label_id DESC) AS place
    FROM numbered m JOIN reports r USING (user_id, session_id)
    WHERE r.activity IN ('still', 'walking', 'running', 'cycling', 'in_vehicle')
      AND (m.session_id <> '' OR m.time_ms BETWEEN r.start_ms AND r.end_ms)
)
SELECT m.* EXCLUDE (n), label_id, activity
FROM numbered m LEFT JOIN matches x ON m.n = x.n AND x.place = 1
