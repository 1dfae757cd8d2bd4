"""Delivery and data-quality reports over the merged readings.

All of them are aggregations with map-side combine; per-user medians use the
exact radix selection of :mod:`burstline.operators.order_stats`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstline import schemas
from burstline.operators.merge import keyed
from burstline.operators.order_stats import exact_quantile, previous_in_order

# The display clamp: |value| above this prints as +-21.474836.
CLAMP_LIMIT = 21.474836
LATE_MS = 600_000


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _bad_clock(c: str = "time_ms") -> Column:
    return F.col(c) < F.lit(schemas.MIN_VALID_TIME_MS)


def _expected_length() -> Column:
    return F.when(F.col("sensor") == "light", F.lit(1)).otherwise(F.lit(3))


def feed_health_by_sensor(readings: DataFrame) -> DataFrame:
    """Per sensor: rows, keyless rows, rows read twice, records sent twice and broken clocks.

    ``replayed`` = rows minus distinct records ``(kafka_partition, seq)``;
    ``resent`` = distinct records minus distinct contents
    ``(user_id, time_ms, session_id, readings)``, NULL ids equal and NaN equal
    to NaN (Spark's grouping normalizes both).
    """
    totals = readings.groupBy("sensor").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _count_if(F.col("user_id").isNull()).alias("null_keys"),
        _count_if(_bad_clock()).alias("bad_clock"))
    records = (readings.groupBy("sensor", "kafka_partition", "seq").agg(F.lit(1).alias("_one"))
               .groupBy("sensor").agg(F.count(F.lit(1)).cast("long").alias("_records")))
    contents = (readings.groupBy("sensor", "user_id", "time_ms", "session_id", "readings").agg(F.lit(1).alias("_one"))
                .groupBy("sensor").agg(F.count(F.lit(1)).cast("long").alias("_contents")))
    out = totals.join(records, "sensor").join(contents, "sensor")
    return out.select(
        "sensor", "rows", "null_keys",
        (F.col("rows") - F.col("_records")).alias("replayed"),
        (F.col("_records") - F.col("_contents")).alias("resent"),
        "bad_clock")


def reading_quality_report(readings: DataFrame) -> DataFrame:
    """Per user and sensor: empty, wrong-length, NaN, infinite and clamped readings, and bad clocks."""
    n = F.size("readings")
    has_nan = F.exists("readings", lambda v: F.isnan(v))
    has_inf = F.exists("readings", lambda v: F.abs(v.cast("double")) == F.lit(float("inf")))
    clamped = F.exists("readings", lambda v: ~F.isnan(v) & (F.abs(v.cast("double")) != F.lit(float("inf")))
                       & (F.abs(v.cast("double")) > F.lit(CLAMP_LIMIT)))
    return keyed(readings).groupBy("user_id", "sensor").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _count_if(n == 0).alias("empty"),
        _count_if((n > 0) & (n != _expected_length())).alias("wrong_length"),
        _count_if(has_nan).alias("has_nan"),
        _count_if(has_inf).alias("has_inf"),
        _count_if(clamped).alias("clamped"),
        _count_if(_bad_clock()).alias("bad_clock"))


def late_arrivals(readings: DataFrame) -> DataFrame:
    """Broker delay (``arrival_ms - time_ms``) per user and sensor, over rows with a valid clock."""
    valid = keyed(readings).where(~_bad_clock()).withColumn("delay_ms", F.col("arrival_ms") - F.col("time_ms"))
    stats = valid.groupBy("user_id", "sensor").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _count_if(F.col("delay_ms") > LATE_MS).alias("late_rows"),
        _count_if(F.col("delay_ms") < 0).alias("early_rows"),
        F.max("delay_ms").alias("max_delay_ms"))
    median = exact_quantile(valid, ["user_id", "sensor"], "delay_ms", 0.5, "median_delay_ms")
    return stats.join(median, ["user_id", "sensor"])


def device_time_regressions(readings: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Per user and sensor, in record order: rows whose device time runs backwards, and the largest drop."""
    rows = previous_in_order(keyed(readings), ["user_id", "sensor"], schemas.RECORD_ORDER, ["time_ms"],
                             bucket_width=bucket_ms)
    drop = F.col("prev_time_ms") - F.col("time_ms")
    return rows.groupBy("user_id", "sensor").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        _count_if(drop > 0).alias("regressions"),
        F.max(F.when(drop > 0, drop)).cast("long").alias("max_step_back_ms"))


def user_id_variants(readings: DataFrame) -> DataFrame:
    """User ids that differ only in letter case or surrounding ASCII spaces."""
    canonical = F.lower(F.trim(F.col("user_id")))
    spellings = keyed(readings).groupBy(canonical.alias("canonical_id"), "user_id").agg(
        F.count(F.lit(1)).alias("_rows"))
    grouped = spellings.groupBy("canonical_id").agg(
        F.array_sort(F.collect_list("user_id")).alias("variants"),
        F.sum("_rows").cast("long").alias("rows"))
    return grouped.where(F.size("variants") >= 2)


def sampling_rate_by_sensor(readings: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Per user and sensor: the lower median of positive device-clock steps within a session, as Hz."""
    rows = keyed(readings).select("user_id", "sensor", "session_id", "time_ms")
    # Equal device times only add zero steps, so consecutive distinct times give every positive
    # step; folding to distinct times first also caps a bucket at one row per millisecond, even
    # when a broken clock sends many readings at time 0.
    times = rows.where(F.col("time_ms").isNotNull()).groupBy("user_id", "sensor", "session_id", "time_ms").agg(
        F.lit(1).alias("_one"))
    ordered = previous_in_order(times, ["user_id", "sensor", "session_id"], ["time_ms"], ["time_ms"],
                                bucket_width=bucket_ms)
    steps = ordered.withColumn("step", F.col("time_ms") - F.col("prev_time_ms")).where(F.col("step") > 0)
    counts = rows.groupBy("user_id", "sensor").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    median = exact_quantile(steps, ["user_id", "sensor"], "step", 0.5, "median_gap_ms")
    out = counts.join(median, ["user_id", "sensor"], "left")
    return out.select("user_id", "sensor", "rows", "median_gap_ms",
                      (F.lit(1000.0) / F.col("median_gap_ms")).alias("rate_hz"))


def session_summary(readings: DataFrame) -> DataFrame:
    """Per user and app session: rows per sensor and the device and arrival time spans."""
    per_sensor = [_count_if(F.col("sensor") == s).alias(f"{s}_rows")
                  for s in ("accelerometer", "linear_acceleration", "gyroscope", "light")]
    return keyed(readings).groupBy("user_id", "session_id").agg(
        *per_sensor,
        F.min("time_ms").alias("min_time_ms"), F.max("time_ms").alias("max_time_ms"),
        F.min("arrival_ms").alias("min_arrival_ms"), F.max("arrival_ms").alias("max_arrival_ms"))


def user_sensor_coverage(readings: DataFrame) -> DataFrame:
    """Per user: rows of each sensor and the sorted list of sensors delivered."""
    names = ("accelerometer", "gyroscope", "light", "linear_acceleration")
    agg = keyed(readings).groupBy("user_id").agg(
        *[_count_if(F.col("sensor") == s).alias(f"{s}_rows") for s in names])
    present = F.filter(F.array(*[F.when(F.col(f"{s}_rows") > 0, F.lit(s)) for s in sorted(names)]),
                       lambda x: x.isNotNull())
    return agg.select("user_id", "accelerometer_rows", "linear_acceleration_rows", "gyroscope_rows",
                      "light_rows", present.alias("sensors"))


def concurrent_recorders(readings: DataFrame) -> DataFrame:
    """Per arrival minute: distinct users with a reading, and all rows."""
    minute = (F.floor(F.col("arrival_ms") / F.lit(60_000)) * F.lit(60_000)).cast("long")
    return readings.groupBy(minute.alias("minute_ms")).agg(
        F.countDistinct("user_id").cast("long").alias("users"),
        F.count(F.lit(1)).cast("long").alias("records"))


def light_hourly_profile(light: DataFrame) -> DataFrame:
    """Per user and UTC hour of arrival: lux statistics over single, finite light values."""
    lux = F.col("readings")[0].cast("double")
    hour = F.floor(F.pmod(F.col("arrival_ms"), F.lit(86_400_000)) / F.lit(3_600_000)).cast("int")
    good = keyed(light).where((F.size("readings") == 1) & ~F.isnan(lux) & (F.abs(lux) != F.lit(float("inf"))))
    return good.groupBy("user_id", hour.alias("hour")).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg(lux).alias("avg_lux"), F.min(lux).alias("min_lux"), F.max(lux).alias("max_lux"))


def top_users_by_volume(readings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` users by rows (ties by id), with rank and share of all keyed rows.

    The top-k runs as a per-partition take-ordered merge; the total is a
    scalar subquery.
    """
    per_user = keyed(readings).groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("rows"))
    total = keyed(readings).agg(F.count(F.lit(1)).cast("double").alias("n"))
    best = per_user.orderBy(F.col("rows").desc(), F.col("user_id").asc()).limit(int(top))
    rank = F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("user_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "user_id", "rows",
                       (F.col("rows") / total.scalar()).alias("share"))


def device_clock_gaps(readings: DataFrame, gap_ms: int = schemas.RESET_GAP_MS, bucket_ms: int = 60_000) -> DataFrame:
    """Silences of the device clock within an app session: consecutive readings ``gap_ms`` or more apart.

    Readings of a session are ordered by device time (ties by record order),
    over valid clocks and non-empty session ids. Unlike arrival gaps, these
    show the phone pausing its sensors rather than the network delaying them.
    """
    rows = keyed(readings).where(~_bad_clock() & (F.col("session_id") != ""))
    # Gaps lie between consecutive distinct device times; keep the first row of each time (record
    # order) for the sensor that resumed. The fold caps a bucket at one row per millisecond.
    firsts = rows.groupBy("user_id", "session_id", "time_ms").agg(
        F.min(F.struct(*[F.col(c) for c in schemas.RECORD_ORDER])).alias("_f"))
    firsts = firsts.select("user_id", "session_id", "time_ms", F.col("_f.sensor").alias("sensor"))
    ordered = previous_in_order(firsts, ["user_id", "session_id"], ["time_ms"], ["time_ms"],
                                bucket_width=bucket_ms)
    gaps = ordered.where(F.col("time_ms") - F.col("prev_time_ms") >= F.lit(int(gap_ms)))
    return gaps.select("user_id", "session_id", F.col("prev_time_ms").alias("gap_start_ms"),
                       F.col("time_ms").alias("gap_end_ms"),
                       (F.col("time_ms") - F.col("prev_time_ms")).alias("gap_ms"),
                       F.col("sensor").alias("resumed_sensor"))
