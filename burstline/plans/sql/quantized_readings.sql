SELECT user_id, time_ms, session_id, kafka_partition, kafka_offset,
       list_transform(readings, lambda v: CASE WHEN isnan(v) THEN CAST(0 AS FLOAT) ELSE CAST(CAST(least(greatest(floor(CAST(CAST(v AS FLOAT) * CAST(100000000 AS FLOAT) AS DOUBLE) + 0.5), -2147483648), 2147483647) AS FLOAT) / CAST(100000000 AS FLOAT) AS FLOAT) END) AS readings
FROM linear_acceleration
