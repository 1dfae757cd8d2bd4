"""Explicit schemas: the stored feeds, raw messages, registry and outputs.

Nothing is inferred. A reader always passes one of these.
"""

from pyspark.sql import types as T

# The four sensor feeds, in the order the service wires them.
SENSORS = ("linear_acceleration", "accelerometer", "gyroscope", "light")
MOTION_SENSORS = ("accelerometer", "linear_acceleration", "gyroscope")

# Values per reading: three axes for motion sensors, one lux value for light.
EXPECTED_LENGTH = {"accelerometer": 3, "linear_acceleration": 3, "gyroscope": 3, "light": 1}

# Silence after which a user's recording restarts (ms).
RESET_GAP_MS = 5000

# A device clock below this is 0 or in seconds: epoch ms of 2001-09-09.
MIN_VALID_TIME_MS = 1_000_000_000_000

FEED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("time_ms", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("readings", T.ArrayType(T.FloatType())),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
])

MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

REGISTRY = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_type", T.StringType()),
    T.StructField("schema", T.StringType()),
    T.StructField("deleted", T.BooleanType()),
])

ACTIVITY_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("activity", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("reported_at", T.TimestampType()),
])

# The merged, canonical readings table.
READINGS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("time_ms", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("readings", T.ArrayType(T.FloatType())),
    T.StructField("sensor", T.StringType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
])
READING_COLUMNS = [f.name for f in READINGS.fields]

# A user's record order: arrival time, then offset, then feed and partition.
RECORD_ORDER = ["arrival_ms", "seq", "sensor", "kafka_partition"]

STATS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("time_ms", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("arrival_ms", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("elapsed_cs", T.LongType()),
    T.StructField("rate", T.DoubleType()),
])
STATS_COLUMNS = [f.name for f in STATS.fields]

STATS_REPORT_COLUMNS = ["user_id", "count", "clock", "time_sum_sec", "count_per_second", "session_id"]

ROUNDED_COLUMNS = ["user_id", "time_ms", "session_id", "readings"]

STATS_REPORT = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("clock", T.StringType()),
    T.StructField("time_sum_sec", T.StringType()),
    T.StructField("count_per_second", T.StringType()),
    T.StructField("session_id", T.StringType()),
])

ROUNDED = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("time_ms", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("readings", T.ArrayType(T.StringType())),
])

ROSTER = T.StructType([
    T.StructField("time_ms", T.LongType()),
    T.StructField("ids", T.ArrayType(T.StringType())),
])

DECODED = T.StructType(READINGS.fields + [T.StructField("error", T.StringType())])
