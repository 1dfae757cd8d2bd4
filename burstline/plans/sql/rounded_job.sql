SELECT user_id, time_ms, session_id,
       list_transform(readings, lambda v:
         CASE WHEN (CASE WHEN isnan(v) THEN CAST(0 AS FLOAT) ELSE CAST(CAST(least(greatest(floor(CAST(CAST(v AS FLOAT) * CAST(100000000 AS FLOAT) AS DOUBLE) + 0.5), -2147483648), 2147483647) AS FLOAT) / CAST(100000000 AS FLOAT) AS FLOAT) END) < 0 THEN '-' ELSE ' ' END || printf('%09.6f', abs(CAST((CASE WHEN isnan(v) THEN CAST(0 AS FLOAT) ELSE CAST(CAST(least(greatest(floor(CAST(CAST(v AS FLOAT) * CAST(100000000 AS FLOAT) AS DOUBLE) + 0.5), -2147483648), 2147483647) AS FLOAT) / CAST(100000000 AS FLOAT) AS FLOAT) END) AS DOUBLE)))) AS readings
FROM linear_acceleration
