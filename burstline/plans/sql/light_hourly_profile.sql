SELECT user_id, CAST(hour(kafka_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS n,
       avg(CAST(readings[1] AS DOUBLE)) AS avg_lux, min(CAST(readings[1] AS DOUBLE)) AS min_lux,
       max(CAST(readings[1] AS DOUBLE)) AS max_lux
FROM light
WHERE user_id IS NOT NULL AND len(readings) = 1 AND isfinite(readings[1])
GROUP BY 1, 2
