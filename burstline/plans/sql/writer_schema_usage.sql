WITH framed AS (
  SELECT topic, timestamp,
         CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) AS raw_id
  FROM sensor_messages
  WHERE value IS NOT NULL AND octet_length(value) >= 5 AND substr(hex(value), 1, 2) = '00'
)
SELECT topic,
       CAST(CASE WHEN raw_id >= 2147483648 THEN raw_id - 4294967296 ELSE raw_id END AS INTEGER) AS schema_id,
       count(*) AS messages,
       CAST(min(timestamp) AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_seen,
       CAST(max(timestamp) AT TIME ZONE 'UTC' AS TIMESTAMP) AS last_seen,
       EXISTS (SELECT 1 FROM avro_schemas s
               WHERE s.subject = framed.topic || '-value'
                 AND s.schema_id = CAST(CASE WHEN raw_id >= 2147483648 THEN raw_id - 4294967296 ELSE raw_id END AS INTEGER))
         AS registered
FROM framed GROUP BY topic, raw_id
