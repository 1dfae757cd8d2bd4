"""Operators for running a study on the recordings: clean, fuse, pseudonymize, follow up, erase.

The service compares user ids exactly. The study does not: ids that are equal
after trimming spaces and lower-casing are one participant (:func:`participant_id`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstline import schemas
from burstline.operators.merge import dedupe_records, keyed

# Device clocks in epoch milliseconds are at least this; smaller values are seconds or broken.
MIN_CLOCK_MS = 10 ** 12
_MIN_CLOCK_S = 10 ** 9
_BROKEN_CLOCK_BUCKETS = 64


def participant_id(user_id: Column) -> Column:
    """The one form of a participant's ids: without surrounding spaces, in lower case."""
    return F.lower(F.trim(user_id))


# ---- cleaning --------------------------------------------------------------------------------

def judge_readings(readings: DataFrame) -> DataFrame:
    """Add ``reason``: why a reading is unusable (NULL if usable).

    The first that applies of ``no_user``, ``bad_clock``, ``bad_length`` and ``not_finite``.
    """
    values = F.col("readings")
    expected = F.when(F.col("sensor") == "light", 1).otherwise(3)
    unusable = F.exists(values, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return readings.withColumn(
        "reason",
        F.when(F.coalesce(participant_id(F.col("user_id")), F.lit("")) == "", "no_user")
        .when(F.coalesce(F.col("time_ms") < _MIN_CLOCK_S, F.lit(True)), "bad_clock")
        .when(F.coalesce(F.size(values) != expected, F.lit(True)), "bad_length")
        .when(unusable, "not_finite"))


def clean_readings(judged: DataFrame) -> DataFrame:
    """The usable readings under one id per participant, clocks in milliseconds, each reading once.

    Of rows that agree in participant, session, sensor, device time and values, the first to arrive
    stays. Grouping treats 0.0 and -0.0 as equal; the values of the row that stays are kept as sent.
    """
    time_ms = F.col("time_ms")
    usable = judged.where(F.col("reason").isNull()).select(
        participant_id(F.col("user_id")).alias("user_id"),
        F.when(time_ms < MIN_CLOCK_MS, time_ms * 1000).otherwise(time_ms).alias("time_ms"),
        "session_id", "readings", "sensor",
        F.struct("arrival_ms", "seq", "kafka_partition", F.col("readings").alias("sent")).alias("record"))
    first = usable.groupBy("user_id", "time_ms", "session_id", "sensor", "readings").agg(F.min("record").alias("record"))
    return first.select("user_id", "time_ms", "session_id", F.col("record.sent").alias("readings"), "sensor",
                        "record.arrival_ms", "record.seq", "record.kafka_partition")


# ---- sensor fusion -----------------------------------------------------------------------------

def fuse_sensors(readings: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Every accelerometer record beside the latest records of the phone's other sensors, in device time.

    An as-of join per ``(user_id, session_id)``: the match of another sensor is its record with the
    greatest ``time_ms`` not above the accelerometer record's (ties: the last to arrive). Records
    whose clock is broken match nothing. One sort serves all sensors: the feeds share one window, split
    into buckets of device time so that a long recording spreads over tasks. The last record before a
    bucket comes from a summary of one row per bucket.
    """
    others = [s for s in schemas.SENSORS if s != "accelerometer"]
    is_base, clock_ok = F.col("sensor") == "accelerometer", F.col("time_ms") >= MIN_CLOCK_MS
    # Broken clocks often repeat one value; spread by offset, they stay small buckets without matches.
    bucket = F.when(clock_ok, F.floor(F.col("time_ms") / F.lit(int(bucket_ms)))).otherwise(
        -1 - F.pmod("seq", F.lit(_BROKEN_CLOCK_BUCKETS)))
    rows = keyed(dedupe_records(readings)).where(is_base | clock_ok).withColumn("bucket", bucket.cast("long"))
    found = F.struct("readings", "time_ms")
    group = ["user_id", "session_id"]

    def found_of(sensor: str) -> Column:
        return F.when(F.col("sensor") == sensor, found)

    order = F.struct("time_ms", "arrival_ms", "seq", "kafka_partition")
    summary = rows.where(~is_base).groupBy(*group, "bucket").agg(
        *[F.max_by(found, F.when(F.col("sensor") == s, order)).alias(s) for s in others])
    # Every bucket with accelerometer rows needs the last record of the buckets before it.
    needed = rows.groupBy(*group, "bucket").agg(F.max(is_base).alias("has_base")).join(summary, [*group, "bucket"], "left")
    before = Window.partitionBy(*group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = needed.select(*group, "bucket", "has_base",
                            *[F.last(s, ignorenulls=True).over(before).alias(f"earlier_{s}") for s in others])
    # At equal device times the other sensors' records come first, so that they match.
    so_far = Window.partitionBy(*group, "bucket").orderBy("time_ms", is_base, "arrival_ms", "seq", "kafka_partition") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = rows.select("*", *[F.last(found_of(s), ignorenulls=True).over(so_far).alias(f"within_{s}") for s in others])
    fused = matched.where(is_base).join(carried.where("has_base").drop("has_base"), [*group, "bucket"])
    columns = []
    for s in others:
        match = F.coalesce(f"within_{s}", f"earlier_{s}")
        columns += [match["readings"].alias(s), (F.col("time_ms") - match["time_ms"]).alias(f"{s}_age_ms")]
    return fused.select("user_id", "session_id", "time_ms", "kafka_partition", F.col("seq").alias("kafka_offset"),
                        F.col("readings").alias("accelerometer"), *columns)


# ---- follow-up ---------------------------------------------------------------------------------

def participant_compliance(feeds: DataFrame, labels: DataFrame) -> DataFrame:
    """Per participant: days and sessions recorded, prompts answered, and the share of sessions answered for.

    ``feeds`` holds decoded records with ``user_id, session_id, time_ms, kafka_ts``.
    """
    day = F.when(F.col("time_ms") >= MIN_CLOCK_MS, F.floor(F.col("time_ms") / F.lit(86_400_000)))
    named = F.when(F.col("session_id") != "", F.col("session_id"))
    recorded = keyed(feeds).groupBy(participant_id(F.col("user_id")).alias("user_id"), named.alias("session_id"),
                                    day.alias("day")).agg(F.max("kafka_ts").alias("last_arrival"))
    totals = recorded.groupBy("user_id").agg(F.count_distinct("day").alias("recording_days"),
                                             F.max("last_arrival").alias("last_arrival"))
    reports = keyed(labels).select(participant_id(F.col("user_id")).alias("user_id"), "session_id", "label_id",
                                   F.col("activity").isNotNull().alias("is_answered"))
    prompts = reports.groupBy("user_id", "label_id").agg(F.max("is_answered").alias("is_answered")).groupBy("user_id").agg(
        F.count("label_id").alias("prompts"), F.count_if("is_answered").alias("answered"))
    answered = reports.where("is_answered").select("user_id", "session_id", F.lit(True).alias("is_answered")).distinct()
    sessions = recorded.where("session_id is not null").select("user_id", "session_id").distinct() \
        .join(answered, ["user_id", "session_id"], "left").groupBy("user_id") \
        .agg(F.count("session_id").alias("sessions"), F.count("is_answered").alias("answered_sessions"))
    joined = totals.join(sessions, "user_id", "full").join(prompts, "user_id", "full")

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return joined.select(
        "user_id", count("recording_days"), count("sessions"), "last_arrival", count("prompts"), count("answered"),
        count("answered_sessions"),
        F.when(F.col("sessions") > 0, F.col("answered_sessions") / F.col("sessions")).alias("compliance"))


# ---- privacy -----------------------------------------------------------------------------------

def pseudonym(user_id: Column, secret: str) -> Column:
    """A participant's stable pseudonym: the HMAC-SHA256 of the id under ``secret``, as hex; NULL for NULL.

    Built from the JVM's SHA-256. The two padded keys stand in the query plan as literals, so keep
    plans and event logs of such a job as safe as the secret.
    """
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(inner, participant_id(user_id).cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def pseudonymize(df: DataFrame, secret: str) -> DataFrame:
    """``df`` with ``participant`` in place of ``user_id``."""
    return df.select(*[pseudonym(F.col(c), secret).alias("participant") if c == "user_id" else F.col(c)
                       for c in df.columns])


def message_user_id(key: Column) -> Column:
    """The user id in a message key: a framed Avro string, or bare text if the first byte is not 0.

    The schema id does not matter. NULL if the string does not fill the key or is not UTF-8.
    """
    # An Avro string starts with twice its length: 7 bits a byte, lowest first, the top bit set on all but the last.
    # Four such bytes hold lengths of up to 128 MB.
    length_hex = F.regexp_extract(F.hex(F.substring(key, 6, 4)), "^(?:[89A-F].)*?[0-7].", 0)
    length_bytes = (F.length(length_hex) / 2).cast("int")
    doubled = F.lit(0)
    for i in range(4):
        byte = F.conv(F.substring(length_hex, 2 * i + 1, 2), 16, 10).cast("int")
        doubled += F.when(length_bytes > i, byte.bitwiseAND(F.lit(127)) * (1 << 7 * i)).otherwise(0)
    rest = F.length(key) - 5 - length_bytes
    framed = F.when((length_bytes > 0) & (doubled == 2 * rest), F.substring(key, 6 + length_bytes, rest))
    text = F.when(F.hex(F.substring(key, 1, 1)) == "00", framed).otherwise(key)
    return F.when(F.is_valid_utf8(text.cast("string")), text.cast("string"))


def is_participant(user_id: Column, participant: str) -> Column:
    """Whether an id is the participant's; false for NULL."""
    return F.coalesce(participant_id(user_id) == participant_id(F.lit(participant)), F.lit(False))
