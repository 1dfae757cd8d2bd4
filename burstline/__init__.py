"""burstline: per-user sensor-stream analytics on Spark.

Four phone sensor feeds (accelerometer, linear acceleration, gyroscope and
light) are merged into one keyed readings table. From it the library derives
running recording stats (count, elapsed time and rate, reset after 5 s of
silence), the roster of known users, fixed-point display strings for
readings, registry-framed Avro messages, and a set of delivery and activity
reports. Every operator is a plain DataFrame function that runs unchanged on
batch tables and, where stated, on Structured Streaming sources.
"""

__version__ = "0.2.0"
