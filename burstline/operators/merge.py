"""Bring feeds to the canonical readings shape and merge them.

Each feed row becomes one readings row: the record key as ``user_id``, the
device clock as ``time_ms``, the broker clock as ``arrival_ms`` and the topic
offset as ``seq``. The merge is a UNION ALL: repeated rows, NULL keys and raw
values are kept, and no order is promised. Order-sensitive operators sort by
the record order ``(arrival_ms, seq, sensor, kafka_partition)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burstline import schemas


def conform_readings(feed: DataFrame, sensor: str) -> DataFrame:
    """Map one decoded feed to the readings columns, tagged with its sensor.

    Records written by older app versions carry no session id; it becomes ``""``.
    Columns a feed lacks are filled with typed NULLs.
    """
    cols = set(feed.columns)

    def pick(name: str, dtype: str):
        return F.col(name).cast(dtype) if name in cols else F.lit(None).cast(dtype)

    session = F.coalesce(pick("session_id", "string"), F.lit("")) if "session_id" in cols else F.lit("")
    if "arrival_ms" in cols:
        arrival = F.col("arrival_ms").cast("long")
    else:
        arrival = F.unix_millis(F.col("kafka_ts")) if "kafka_ts" in cols else F.col("time_ms").cast("long")
    seq = F.col("seq").cast("long") if "seq" in cols else pick("kafka_offset", "long")
    return feed.select(
        pick("user_id", "string").alias("user_id"),
        pick("time_ms", "long").alias("time_ms"),
        session.alias("session_id"),
        pick("readings", "array<float>").alias("readings"),
        F.lit(sensor).alias("sensor"),
        arrival.alias("arrival_ms"),
        seq.alias("seq"),
        pick("kafka_partition", "int").alias("kafka_partition"),
    )


def merge_sensors(feeds: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of the conformed feeds; works on batch and streaming frames alike."""
    merged = None
    for sensor, feed in feeds.items():
        part = conform_readings(feed, sensor)
        merged = part if merged is None else merged.unionByName(part)
    if merged is None:
        raise ValueError("no feeds to merge")
    return merged


def keyed(readings: DataFrame) -> DataFrame:
    """Rows with a user id: the input of every per-user operator (ids compare exactly)."""
    return readings.where(F.col("user_id").isNotNull())


def dedupe_records(readings: DataFrame) -> DataFrame:
    """One row per topic record ``(sensor, kafka_partition, seq)``.

    Copies of a record read twice are identical, so any copy serves.
    Records the producer sent twice have different offsets and both stay.
    The aggregation is partial (map side) before its shuffle.
    """
    return readings.dropDuplicates(["sensor", "kafka_partition", "seq"]).select(*schemas.READING_COLUMNS)
