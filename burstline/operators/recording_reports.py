"""Reports built on recording bursts (see :mod:`burstline.operators.bursts`).

Each starts from the annotated readings (gap, reset, burst number, running
count and elapsed time) and aggregates per ``(user_id, burst_no)`` or per day,
with map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burstline import schemas
from burstline.config import checkpoint_dir
from burstline.operators.order_stats import exact_quantile

BACKLOG_DELAY_MS = 600_000


def burst_summary(annotated: DataFrame) -> DataFrame:
    """One row per burst: span, rows, distinct sensors and the final running stats."""
    agg = annotated.groupBy("user_id", "burst_no").agg(
        F.min("arrival_ms").alias("start_ms"),
        F.max("arrival_ms").alias("end_ms"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.countDistinct("sensor").cast("long").alias("sensors"),
        # Count and elapsed time only grow within a burst, so its last row holds both maxima.
        F.max("count").alias("final_count"),
        F.max("elapsed_cs").alias("final_elapsed_cs"))
    return agg.select("user_id", "burst_no", "start_ms", "end_ms", "records", "sensors",
                      "final_count", "final_elapsed_cs")


def idle_periods(annotated: DataFrame) -> DataFrame:
    """Each silence of the reset gap or more: from the previous record to the reset record."""
    resets = annotated.where(F.col("is_reset"))
    return resets.select(
        "user_id", "burst_no",
        (F.col("arrival_ms") - F.col("gap_ms")).alias("idle_start_ms"),
        F.col("arrival_ms").alias("idle_end_ms"),
        F.col("gap_ms").alias("idle_ms"))


def daily_user_summary(annotated: DataFrame) -> DataFrame:
    """Per user and UTC arrival day: rows, bursts begun and recorded hundredths of a second."""
    day = F.date_from_unix_date(F.floor(F.col("arrival_ms") / F.lit(86_400_000)).cast("int"))
    starts = F.col("is_burst_start")
    return annotated.groupBy("user_id", day.alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count(F.when(starts, F.lit(1))).cast("long").alias("bursts_started"),
        F.sum("inc_cs").cast("long").alias("recorded_cs"))


def _magnitude() -> Column:
    r = F.col("readings")
    return F.sqrt(r[0].cast("double") ** 2 + r[1].cast("double") ** 2 + r[2].cast("double") ** 2)


def _three_finite() -> Column:
    finite = F.forall("readings", lambda v: ~F.isnan(v) & (F.abs(v.cast("double")) != F.lit(float("inf"))))
    return (F.size("readings") == 3) & finite


def motion_intensity_by_burst(annotated: DataFrame) -> DataFrame:
    """Accelerometer magnitude per burst: count, mean, max and population deviation."""
    rows = annotated.where((F.col("sensor") == "accelerometer") & _three_finite()).withColumn("_mag", _magnitude())
    return rows.groupBy("user_id", "burst_no").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("_mag").alias("mean_mag"),
        F.max("_mag").alias("max_mag"),
        F.stddev_pop("_mag").alias("std_mag"))


def backlog_bursts(annotated: DataFrame, min_delay_ms: int = BACKLOG_DELAY_MS) -> DataFrame:
    """Bursts whose every reading reached the broker more than ``min_delay_ms`` after it was taken."""
    delay = F.col("arrival_ms") - F.col("time_ms")
    agg = annotated.groupBy("user_id", "burst_no").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min(delay).alias("min_delay_ms"),
        F.max(delay).alias("max_delay_ms"))
    return agg.where(F.col("min_delay_ms") > F.lit(int(min_delay_ms)))


def clock_skew_by_user(annotated: DataFrame) -> DataFrame:
    """Each phone's clock offset from the broker, over valid clocks outside backlog bursts.

    The backlog bursts are few and small next to the readings; the anti join
    lets adaptive execution broadcast them when their measured size allows.
    """
    checkpoint_dir(annotated.sparkSession)
    # Both branches read the same four columns; a checkpoint runs the burst scan once.
    annotated = annotated.select("user_id", "burst_no", "time_ms", "arrival_ms").checkpoint(eager=True)
    backlog = backlog_bursts(annotated).select("user_id", "burst_no")
    rows = (annotated.where(F.col("time_ms") >= F.lit(schemas.MIN_VALID_TIME_MS))
            .join(backlog, ["user_id", "burst_no"], "left_anti")
            .withColumn("offset_ms", F.col("time_ms") - F.col("arrival_ms")))
    stats = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.min("offset_ms").alias("min_offset_ms"),
        F.max("offset_ms").alias("max_offset_ms"))
    median = exact_quantile(rows, ["user_id"], "offset_ms", 0.5, "median_offset_ms")
    return stats.join(median, "user_id").select("user_id", "rows", "median_offset_ms", "min_offset_ms",
                                                "max_offset_ms")
