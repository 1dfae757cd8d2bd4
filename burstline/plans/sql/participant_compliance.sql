WITH feeds AS (
  SELECT lower(trim(user_id, ' ')) AS participant, session_id, time_ms, kafka_ts
  FROM (SELECT * FROM accelerometer UNION ALL SELECT * FROM linear_acceleration
        UNION ALL SELECT * FROM gyroscope UNION ALL SELECT * FROM light)
  WHERE user_id IS NOT NULL
),
reports AS (
  SELECT lower(trim(user_id, ' ')) AS participant, session_id, label_id, activity
  FROM activity_labels WHERE user_id IS NOT NULL
),
everyone AS (SELECT participant FROM feeds UNION SELECT participant FROM reports),
recorded AS (
  SELECT participant,
         count(DISTINCT time_ms // 86400000) FILTER (WHERE time_ms >= 1000000000000) AS recording_days,
         count(DISTINCT session_id) FILTER (WHERE session_id <> '') AS sessions,
         max(kafka_ts) AS last_arrival,
         count(DISTINCT session_id) FILTER (WHERE session_id <> '' AND (participant, session_id) IN
           (SELECT (participant, session_id) FROM reports WHERE activity IS NOT NULL)) AS answered_sessions
  FROM feeds GROUP BY participant
),
prompted AS (
  SELECT participant, count(DISTINCT label_id) AS prompts,
         count(DISTINCT label_id) FILTER (WHERE activity IS NOT NULL) AS answered
  FROM reports GROUP BY participant
)
SELECT participant AS user_id, coalesce(recording_days, 0), coalesce(sessions, 0), last_arrival,
       coalesce(prompts, 0), coalesce(answered, 0), coalesce(answered_sessions, 0),
       CASE WHEN sessions > 0 THEN answered_sessions / sessions END AS compliance
FROM everyone LEFT JOIN recorded USING (participant) LEFT JOIN prompted USING (participant)
