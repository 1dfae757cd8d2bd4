"""Even sampling rates for motion sensors, and what repeats in them.

Phones sample at 5 to 50 readings a second, unevenly. ``resample`` puts every
sensor's readings on one grid of device time by linear interpolation, and
``movement_frequency`` finds the strongest repetition in each full window of
it, such as the step rate of walking.

A series is one sensor of one recording session. It is cut into buckets of
device time, so that a long session spreads over tasks. Readings near the
start of a bucket are also sent to the bucket before it, whose last reading
may need them as its neighbour; this takes one shuffle and no join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstline import schemas
from burstline.operators.activity import is_vector

STEP_MS = 50
WINDOW_MS = 10_000
#: Below this, the motion of a window counts as none.
STILL = 1e-6
_BUCKET_MS = 60_000
SERIES = ["user_id", "session_id", "sensor"]


def resample(readings: DataFrame, step_ms: int = STEP_MS, gap_ms: int = schemas.RESET_GAP_MS) -> DataFrame:
    """Motion readings at every multiple of ``step_ms``: ``user_id, session_id, sensor, time_ms, x, y, z``.

    Values between two neighbouring readings lie on the straight line from one to the other. Silences of
    ``gap_ms`` or more stay empty, and nothing lies outside a series' first and last reading. Readings
    without a user, with a broken clock or other than three finite values are left out; of several with one
    device time the first to arrive counts, so records read or sent twice change nothing.
    """
    width = max(_BUCKET_MS, int(gap_ms))
    usable = readings.where(F.col("sensor").isin(*schemas.MOTION_SENSORS) & F.col("user_id").isNotNull()
                            & (F.col("time_ms") >= schemas.MIN_VALID_TIME_MS) & is_vector())
    own = F.floor(F.col("time_ms") / F.lit(width)).cast("long")
    near_start = F.col("time_ms") % F.lit(width) < F.lit(int(gap_ms))
    rows = usable.select(*SERIES, "time_ms", "readings", "arrival_ms", "seq", "kafka_partition", own.alias("own"),
                         F.explode(F.when(near_start, F.array(own, own - 1)).otherwise(F.array(own))).alias("bucket"))
    in_time = Window.partitionBy(*SERIES, "bucket").orderBy("time_ms", "arrival_ms", "seq", "kafka_partition")
    first = rows.withColumn("before_ms", F.lag("time_ms").over(in_time)).where(
        F.col("before_ms").isNull() | (F.col("before_ms") < F.col("time_ms")))
    neighbours = first.withColumn("next", F.lead(F.struct("time_ms", "readings")).over(in_time)).where("own = bucket")

    start, span = F.col("time_ms"), F.col("next.time_ms") - F.col("time_ms")
    step = F.lit(int(step_ms)).cast("long")
    # The next reading gives its own rows, so a line ends just before it.
    last = F.when(span < F.lit(int(gap_ms)), F.col("next.time_ms") - 1).otherwise(start)
    lines = neighbours.withColumn("first_ms", F.try_add(start, F.pmod(-start, step))).withColumn("last_ms", last)
    points = lines.where(F.col("first_ms") <= F.col("last_ms")).withColumn(
        "at_ms", F.explode(F.sequence("first_ms", "last_ms", step)))

    def on_line(axis: int) -> Column:
        here, there = F.col("readings")[axis].cast("double"), F.col("next.readings")[axis].cast("double")
        return F.when(F.col("at_ms") == start, here).otherwise(here + (there - here) * ((F.col("at_ms") - start) / span))

    return points.select(*SERIES, F.col("at_ms").alias("time_ms"), on_line(0).alias("x"), on_line(1).alias("y"),
                         on_line(2).alias("z"))


def _strongest(motion: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of samples: the strongest of the cycles ``low..high`` per row, and its share of the power of all cycles."""
    power = np.abs(np.fft.rfft(motion - motion.mean(axis=1, keepdims=True), axis=1)) ** 2
    best = low + power[:, low:high + 1].argmax(axis=1)
    total = power[:, 1:].sum(axis=1)
    return best, power[np.arange(len(power)), best] / np.where(total > 0, total, 1)


def movement_frequency(resampled: DataFrame, step_ms: int = STEP_MS, window_ms: int = WINDOW_MS,
                       lowest_hz: float = 0.5, highest_hz: float = 5.0) -> DataFrame:
    """The main movement frequency of every full window: ``user_id, session_id, window_start_ms, frequency_hz, share``.

    Works on the accelerometer's rows of :func:`resample` and on the length of the acceleration, so it does
    not matter how the phone is turned. ``share`` is the power of that frequency among all frequencies. Windows
    with missing samples give no row; without any motion, both values are NULL.
    """
    samples = int(window_ms) // int(step_ms)
    seconds = window_ms / 1000
    low, high = round(lowest_hz * seconds), round(highest_hz * seconds)

    def analyse(lengths: pa.Array) -> pa.Array:
        motion = lengths.flatten().to_numpy(zero_copy_only=False).reshape(-1, samples)
        still = (np.abs(motion - motion.mean(axis=1, keepdims=True)) <= STILL).all(axis=1)
        best, share = _strongest(motion, low, high)
        return pa.StructArray.from_arrays([pa.array(best / seconds, mask=still), pa.array(share, mask=still)],
                                          ["frequency_hz", "share"])

    found = F.arrow_udf(analyse, "frequency_hz double, share double")
    start = F.col("time_ms") - F.col("time_ms") % F.lit(int(window_ms))
    length = F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y") + F.col("z") * F.col("z"))
    # A window holds at most window_ms / step_ms rows, however long the recording.
    windows = resampled.where(F.col("sensor") == "accelerometer").groupBy(
        "user_id", "session_id", start.alias("window_start_ms")).agg(
        F.sort_array(F.collect_list(F.struct("time_ms", length.alias("length")))).alias("samples"))
    full = windows.where(F.size("samples") == samples).withColumn("found", found(F.col("samples.length")))
    return full.select("user_id", "session_id", "window_start_ms", "found.frequency_hz", "found.share")
